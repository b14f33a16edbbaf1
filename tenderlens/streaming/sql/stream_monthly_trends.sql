-- uses: enriched_versions
SELECT award_year, award_month, procedure_category, count(*) AS total_contracts,
    sum(contract_value_eur) AS total_value_eur,
    count(*) FILTER (is_sme) AS sme_contracts,
    count(*) FILTER (number_of_offers = 1) AS single_bidder_contracts
FROM enriched_versions
WHERE is_current AND batch_no > 0 AND award_year BETWEEN 2018 AND 2023
GROUP BY ALL
