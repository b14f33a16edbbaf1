SELECT 'cpv' AS column_name, count(DISTINCT cpv) AS distinct_count,
    count(*) - count(cpv) AS missing_count, 100 * avg((cpv IS NULL)::INT) AS missing_pct
FROM award_rows
UNION ALL
SELECT 'win_name', count(DISTINCT win_name),
    count(*) - count(win_name), 100 * avg((win_name IS NULL)::INT)
FROM award_rows
