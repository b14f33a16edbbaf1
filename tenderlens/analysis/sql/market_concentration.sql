-- uses: studied_notices
SELECT buyer_country, cpv_division, award_year, sum(contracts)::BIGINT AS total_contracts,
    count(*) AS vendor_count, sum(spend) AS total_value_eur, sum(pct * pct) AS hhi,
    max(pct) AS top1_pct, list_sum(max(pct, 4)) AS top4_pct
FROM (
    SELECT *,
        100 * spend / sum(spend) OVER (PARTITION BY buyer_country, cpv_division, award_year) AS pct
    FROM (
        SELECT buyer_country, cpv_division, award_year, vendor_name, vendor_country,
            count(*) AS contracts, sum(contract_value_eur) AS spend
        FROM studied_notices
        WHERE COLUMNS(['buyer_country', 'cpv_division', 'vendor_name', 'contract_value_eur'])
            IS NOT NULL
        GROUP BY ALL))
GROUP BY ALL
