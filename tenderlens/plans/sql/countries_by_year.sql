-- uses: reporting_scope
SELECT award_year, buyer_country, count(notice_id) AS total_contracts,
    sum(contract_value_eur) AS total_value_eur
FROM reporting_scope
GROUP BY ALL
