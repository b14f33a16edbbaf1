-- uses: vendor_values
SELECT vendor_name, vendor_country, contracts AS total_contracts,
    round(spend / 1e4) / 100 AS total_value_mn_eur,
    round(1e6 * spend / sum(spend) OVER ()) / 1e4 AS pct_of_total_spend
FROM vendor_values
ORDER BY total_value_mn_eur DESC, vendor_name, vendor_country NULLS LAST
LIMIT 20
