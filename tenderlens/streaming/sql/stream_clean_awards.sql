-- uses: repaired_rows
SELECT DISTINCT update_no, * EXCLUDE (row_no, update_no)
FROM repaired_rows
WHERE batch_no > 0 AND cancelled IS DISTINCT FROM 1
