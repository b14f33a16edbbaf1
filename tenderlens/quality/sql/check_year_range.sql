-- uses: filter_cancelled
SELECT 'year_range' AS check_name, 'year' AS column_name, 'error' AS severity,
    count(*) AS violations, if(violations = 0, 'pass', 'fail') AS status
FROM filter_cancelled
WHERE year < 2018 OR year > 2023
