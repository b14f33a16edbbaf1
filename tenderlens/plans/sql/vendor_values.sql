-- Each vendor's contracts and value, from the mart rows that have a value.
-- uses: mart_vendor_concentration
SELECT vendor_name, vendor_country, sum(total_contracts)::BIGINT AS contracts,
    sum(total_value_eur) AS spend
FROM mart_vendor_concentration
WHERE total_value_eur IS NOT NULL
GROUP BY ALL
