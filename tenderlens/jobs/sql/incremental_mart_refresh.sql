-- uses: enriched_versions
SELECT award_year, award_month, award_quarter, covid_period, buyer_country, procedure_category,
    contract_type,
    count(notice_id) AS total_contracts,
    sum(contract_value_eur) AS total_value_eur,
    avg(contract_value_eur) AS avg_value_eur,
    median(contract_value_eur) AS median_value_eur,
    avg(number_of_offers) AS avg_offers,
    count(*) FILTER (is_sme) AS sme_contracts
FROM enriched_versions
WHERE is_current AND award_year BETWEEN 2018 AND 2023
GROUP BY ALL
