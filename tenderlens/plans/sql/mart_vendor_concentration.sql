-- uses: dated_notices
SELECT vendor_name, vendor_country, award_year, covid_period, cpv_category_name,
    procedure_category,
    count(notice_id) AS total_contracts,
    sum(contract_value_eur) AS total_value_eur,
    avg(contract_value_eur) AS avg_value_eur,
    bool_or(is_sme IS TRUE)::INT AS is_sme
FROM dated_notices
WHERE vendor_name IS NOT NULL
GROUP BY ALL
