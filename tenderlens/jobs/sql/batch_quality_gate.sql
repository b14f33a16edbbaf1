-- uses: stream_clean_awards
SELECT batch_no, count(update_no) AS row_count,
    count(*) FILTER (year NOT BETWEEN 2018 AND 2023) AS year_violations,
    row_count - count(id_notice_can) AS null_ids,
    row_count - count(year) AS null_years,
    row_count - count(iso_country_code) AS null_countries,
    row_count - count(top_type) AS null_procedures,
    if(year_violations > 0, 'fail', 'pass') AS status,
    if(status = 'pass', row_count, 0) AS published_rows,
    if(status = 'fail', row_count, 0) AS quarantined_rows
FROM (SELECT DISTINCT batch_no FROM award_updates) LEFT JOIN stream_clean_awards USING (batch_no)
GROUP BY batch_no
