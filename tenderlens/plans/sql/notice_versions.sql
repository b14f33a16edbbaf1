-- The row that stands for each notice in the export and in each delivery.
-- uses: renamed_rows
SELECT notice_id, notice_url, pub_year, dispatch_date, award_date, award_year, award_quarter,
    award_month, buyer_country, buyer_name, buyer_type, buyer_town, contract_type, procedure_type,
    cpv_code, cpv_division, contract_value_eur, is_sme, is_framework, is_eu_funded,
    competition_level, number_of_offers, covid_period, value_band, award_criteria, vendor_name,
    vendor_country, batch_no, is_cancelled IS NOT DISTINCT FROM 1 AS is_withdrawn
FROM renamed_rows
WHERE is_first_award AND if(batch_no = 0, is_cancelled IS DISTINCT FROM 1, notice_id IS NOT NULL)
