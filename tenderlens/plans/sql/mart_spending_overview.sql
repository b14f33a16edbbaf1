-- uses: reporting_scope
SELECT buyer_country, award_year, covid_period, contract_type, procedure_category,
    cpv_category_name,
    count(notice_id) AS total_contracts,
    sum(contract_value_eur) AS total_value_eur,
    avg(contract_value_eur) AS avg_value_eur,
    median(contract_value_eur) AS median_value_eur,
    avg(number_of_offers) AS avg_offers,
    count(*) FILTER (is_sme) AS sme_contracts,
    count(*) FILTER (NOT is_sme) AS non_sme_contracts,
    count(*) FILTER (is_framework) AS framework_contracts
FROM reporting_scope
GROUP BY ALL
