-- Every received row with its fields cleaned and its features derived; none is removed.
-- uses: received_rows
SELECT *,
    year(dt_award)::INT AS award_year,
    quarter(dt_award)::INT AS award_quarter,
    month(dt_award)::INT AS award_month,
    left(cpv::VARCHAR, 2) AS cpv_division,
    CASE WHEN year IN (2018, 2019) THEN 'pre_covid' WHEN year IN (2020, 2021) THEN 'covid'
         WHEN year IN (2022, 2023) THEN 'post_covid' ELSE 'unknown' END AS covid_period,
    CASE WHEN value_euro_fin_2 < 5e4 THEN 'low' WHEN value_euro_fin_2 < 5e5 THEN 'mid'
         WHEN value_euro_fin_2 < 5e6 THEN 'high' WHEN value_euro_fin_2 >= 5e6 THEN 'very_high'
         ELSE 'unknown' END AS value_band,
    CASE b_contractor_sme WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_sme,
    CASE b_fra_agreement WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_framework,
    CASE WHEN number_offers = 1 THEN 'single_bidder' WHEN number_offers <= 5 THEN 'low'
         WHEN number_offers <= 10 THEN 'medium' WHEN number_offers > 10 THEN 'high'
         ELSE 'unknown' END AS competition_level
FROM (
    SELECT * EXCLUDE (
        iso_country_code_all, eu_inst_code, b_accelerated, info_on_non_award, fra_estimated,
        number_tenders_non_eu, number_tenders_other_eu, win_nationalid, received_at
    ) REPLACE (
        try_strptime(regexp_extract(dt_dispatch, '^\d\d?/\d\d?/\d\d$'), '%d/%m/%y')::DATE
            AS dt_dispatch,
        try_strptime(regexp_extract(dt_award, '^\d\d?/\d\d?/\d\d$'), '%d/%m/%y')::DATE AS dt_award,
        if(value_euro_fin_2 > 0, least(value_euro_fin_2, 103891989), NULL) AS value_euro_fin_2,
        if(award_value_euro_fin_1 > 0, least(award_value_euro_fin_1, 103891989), NULL)
            AS award_value_euro_fin_1,
        nullif(regexp_replace(string_split(win_country_code, '---')[1],
            '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), 'nan') AS win_country_code)
    FROM received_rows)
