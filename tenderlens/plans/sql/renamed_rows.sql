-- Every repaired row under analysis names.
-- uses: repaired_rows
SELECT batch_no,
    id_notice_can AS notice_id, ted_notice_url AS notice_url, id_award AS award_id,
    id_lot_awarded AS lot_id, year AS pub_year, dt_dispatch AS dispatch_date,
    dt_award AS award_date, award_year, award_quarter, award_month,
    iso_country_code AS buyer_country, cae_name AS buyer_name, cae_type AS buyer_type,
    cae_town AS buyer_town, type_of_contract AS contract_type, top_type AS procedure_type,
    cpv AS cpv_code, cpv_division, value_euro_fin_2 AS contract_value_eur,
    award_value_euro_fin_1 AS award_value_eur, win_name AS vendor_name,
    win_country_code AS vendor_country, win_town AS vendor_town, is_sme, is_framework,
    b_eu_funds AS is_eu_funded, cancelled AS is_cancelled,
    row_number() OVER (PARTITION BY id_notice_can, batch_no
        ORDER BY cancelled IS NOT DISTINCT FROM 1, row_no, update_no) = 1 AS is_first_award,
    number_offers AS number_of_offers, competition_level, covid_period, value_band,
    crit_code AS award_criteria
FROM repaired_rows
