-- uses: dated_notices
SELECT vendor_name, vendor_country, count(notice_id) AS total_contracts
FROM dated_notices
WHERE vendor_name IS NOT NULL
GROUP BY ALL
ORDER BY total_contracts DESC, vendor_name, vendor_country NULLS LAST
LIMIT 10
