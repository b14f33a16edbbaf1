-- uses: received_rows
SELECT year, count(row_no) AS rows_before, count(update_no) AS rows_appended,
    count(*) AS rows_after, count(DISTINCT id_notice_can) AS notices_after
FROM received_rows
GROUP BY year
