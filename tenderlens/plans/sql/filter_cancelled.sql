-- uses: raw_rows
SELECT * FROM raw_rows WHERE cancelled IS DISTINCT FROM 1
