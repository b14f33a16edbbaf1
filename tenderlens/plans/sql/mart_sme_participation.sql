-- uses: reporting_scope
SELECT buyer_country, award_year, covid_period, cpv_category_name, procedure_category,
    count(notice_id) AS total_contracts,
    count(*) FILTER (is_sme) AS sme_contracts,
    count(*) FILTER (NOT is_sme) AS non_sme_contracts,
    count(*) FILTER (is_sme IS NULL) AS unknown_sme_contracts,
    sum(contract_value_eur) FILTER (is_sme) AS sme_value_eur,
    sum(contract_value_eur) FILTER (NOT is_sme) AS non_sme_value_eur,
    sum(contract_value_eur) AS total_value_eur,
    round(1e4 * sme_contracts / nullif(total_contracts, 0)) / 100 AS sme_rate_pct
FROM reporting_scope
GROUP BY buyer_country, award_year, covid_period, cpv_category_name, procedure_category
