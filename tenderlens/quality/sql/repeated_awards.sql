-- uses: raw_rows
SELECT first_row_no, last_row_no, id_notice_can, id_award, copies
FROM (
    SELECT * EXCLUDE (row_no), min(row_no) AS first_row_no, max(row_no) AS last_row_no,
        count(*) AS copies
    FROM raw_rows GROUP BY ALL)
WHERE copies > 1
