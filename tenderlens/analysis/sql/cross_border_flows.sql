-- uses: studied_notices
SELECT *,
    100 * total_value_eur / sum(total_value_eur) OVER (PARTITION BY covid_period, buyer_country)
        AS pct_of_buyer_spend
FROM (
    SELECT covid_period, buyer_country, vendor_country,
        buyer_country <> vendor_country AS is_cross_border, count(*) AS total_contracts,
        sum(contract_value_eur) AS total_value_eur
    FROM studied_notices
    WHERE buyer_country IS NOT NULL AND vendor_country <> ''
    GROUP BY ALL)
