-- uses: studied_notices
SELECT buyer_country, award_year, cpv_category_name, count(*) AS total_contracts,
    sum(contract_value_eur) AS total_value_eur, avg(contract_value_eur) AS avg_value_eur,
    median(contract_value_eur) AS median_value_eur, count(DISTINCT vendor_name) AS vendor_count
FROM studied_notices
WHERE buyer_country IS NOT NULL
GROUP BY CUBE (buyer_country, award_year, cpv_category_name)
HAVING count(*) > 0
