-- uses: studied_notices
SELECT notice_id, buyer_country, buyer_name, vendor_name, award_date,
    count(*) OVER recent AS window_contracts,
    sum(contract_value_eur) OVER recent AS window_value_eur
FROM studied_notices
WHERE procedure_category = 'direct'
    AND COLUMNS(['buyer_country', 'buyer_name', 'vendor_name']) IS NOT NULL
WINDOW recent AS (PARTITION BY buyer_country, buyer_name, vendor_name
    ORDER BY award_date RANGE INTERVAL 89 DAYS PRECEDING)
QUALIFY window_contracts > 1
