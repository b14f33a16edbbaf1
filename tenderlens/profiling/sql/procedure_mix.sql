SELECT *, (sum(contracts) OVER (PARTITION BY year))::BIGINT AS total_year,
    round_even(1e4 * contracts / nullif(total_year, 0), 0) / 100 AS pct
FROM (
    SELECT year, top_type, count(DISTINCT id_notice_can) AS contracts
    FROM award_rows WHERE year IS NOT NULL AND top_type IS NOT NULL GROUP BY ALL)
