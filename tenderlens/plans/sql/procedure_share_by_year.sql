-- uses: dated_notices
SELECT *,
    round(1e4 * total_contracts / nullif(sum(total_contracts) OVER (PARTITION BY award_year), 0))
        / 100 AS pct_of_year
FROM (
    SELECT award_year, procedure_category, count(notice_id) AS total_contracts
    FROM dated_notices GROUP BY ALL)
