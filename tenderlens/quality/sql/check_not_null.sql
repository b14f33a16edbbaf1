-- uses: filter_cancelled
SELECT 'not_null' AS check_name, column_name,
    if(column_name = 'top_type', 'warn', 'error') AS severity, violations,
    if(violations = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status
FROM (
    SELECT count(*) - count(COLUMNS(['id_notice_can', 'year', 'iso_country_code', 'top_type']))
    FROM filter_cancelled)
UNPIVOT (violations FOR column_name IN (COLUMNS(*)))
