SELECT count(*) AS total_rows, count(DISTINCT id_notice_can) AS unique_notices,
    count(DISTINCT id_award) AS unique_awards,
    total_rows / nullif(unique_notices, 0) AS avg_rows_per_notice
FROM award_rows
