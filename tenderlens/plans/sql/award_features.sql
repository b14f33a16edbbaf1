-- uses: clean_awards
SELECT row_no, award_year, award_quarter, award_month, cpv_division, covid_period, value_band,
    is_sme, is_framework, competition_level
FROM clean_awards
