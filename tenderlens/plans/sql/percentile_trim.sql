-- uses: value_distribution
SELECT row_no, value_euro_fin_2, (SELECT p99_value FROM value_distribution) AS p99_value
FROM raw_rows
WHERE value_euro_fin_2 > 0 AND value_euro_fin_2 <= (SELECT p99_value FROM value_distribution)
