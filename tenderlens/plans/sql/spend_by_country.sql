-- uses: mart_spending_overview
SELECT buyer_country, contracts AS total_contracts,
    round(spend / 1e7) / 100 AS total_spend_bn_eur,
    round(mean_of_means) AS avg_contract_value_eur,
    round(1e4 * spend / sum(spend) OVER ()) / 100 AS pct_of_total_spend
FROM (
    SELECT buyer_country, sum(total_contracts)::BIGINT AS contracts,
        sum(total_value_eur) AS spend, avg(avg_value_eur) AS mean_of_means
    FROM mart_spending_overview GROUP BY ALL)
ORDER BY total_spend_bn_eur DESC NULLS LAST, buyer_country
LIMIT 15
