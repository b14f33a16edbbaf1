-- uses: repaired_rows
SELECT * EXCLUDE (batch_no, update_no),
    row_no = min(row_no) OVER (PARTITION BY id_notice_can) AS is_first_award
FROM repaired_rows
WHERE batch_no = 0 AND cancelled IS DISTINCT FROM 1
