-- uses: studied_notices
SELECT buyer_country, buyer_name, (sum(contracts) OVER buyer)::BIGINT AS total_contracts,
    count(*) OVER buyer AS vendor_count, sum(spend) OVER buyer AS total_value_eur,
    vendor_name AS top_vendor_name, vendor_country AS top_vendor_country,
    100 * spend / total_value_eur AS top_vendor_pct
FROM (
    SELECT buyer_country, buyer_name, vendor_name, vendor_country,
        count(*) AS contracts, sum(contract_value_eur) AS spend
    FROM studied_notices
    WHERE COLUMNS(['buyer_country', 'buyer_name', 'vendor_name', 'contract_value_eur']) IS NOT NULL
    GROUP BY ALL)
WINDOW buyer AS (PARTITION BY buyer_country, buyer_name)
QUALIFY row_number() OVER (buyer ORDER BY round(spend, 2) DESC, vendor_name, vendor_country) = 1
