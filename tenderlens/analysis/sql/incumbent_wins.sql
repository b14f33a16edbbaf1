-- uses: studied_notices
SELECT award_year, procedure_category, count(*) AS follow_ups,
    count(*) FILTER (vendor_name = incumbent) AS incumbent_contracts,
    1e2 * incumbent_contracts / follow_ups AS incumbent_pct
FROM (
    SELECT *, lag(vendor_name) OVER (PARTITION BY buyer_country, buyer_name, cpv_division
        ORDER BY award_date, notice_id) AS incumbent
    FROM studied_notices
    WHERE COLUMNS(['buyer_country', 'buyer_name', 'cpv_division', 'vendor_name']) IS NOT NULL)
WHERE incumbent IS NOT NULL
GROUP BY award_year, procedure_category
