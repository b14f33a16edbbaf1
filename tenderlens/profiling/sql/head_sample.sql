-- uses: raw_rows
SELECT * FROM raw_rows ORDER BY row_no LIMIT 1000
