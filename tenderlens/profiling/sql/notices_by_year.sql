SELECT year, count(*) AS row_count, count(id_notice_can) AS total_rows,
    count(DISTINCT id_notice_can) AS unique_contracts,
    round_even(1e2 * total_rows / nullif(unique_contracts, 0), 0) / 100 AS avg_rows_per_contract
FROM award_rows
WHERE year IS NOT NULL
GROUP BY year
