-- uses: filter_cancelled, table_create
SELECT 'row_count' AS check_name, '*' AS column_name, 'error' AS severity, violations,
    if(violations = 0, 'pass', 'fail') AS status
FROM (
    SELECT abs(count(*) - (SELECT count(*) FROM filter_cancelled)) AS violations FROM table_create)
