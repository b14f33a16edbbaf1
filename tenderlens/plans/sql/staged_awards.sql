-- uses: renamed_rows
SELECT * EXCLUDE (batch_no)
FROM renamed_rows
WHERE batch_no = 0 AND is_cancelled IS DISTINCT FROM 1
