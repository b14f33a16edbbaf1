-- uses: source_columns
WITH sides AS (
    SELECT 0 AS batch_no, * EXCLUDE (row_no) FROM award_rows
    UNION ALL BY NAME
    SELECT DISTINCT ON (update_no) * EXCLUDE (update_no, received_at) FROM award_updates),
counts AS (
    SELECT batch_no::INT AS batch_no, column_name, count(*) AS n,
        CASE WHEN column_type <> 'DOUBLE' THEN text
             WHEN text = '-0.0' THEN '0.0' WHEN text NOT LIKE '%nan' THEN text END AS val
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (batch_no))))
    JOIN source_columns USING (column_name) GROUP BY ALL),
paired AS (
    SELECT delivery, column_name, val, sum(if(batch_no = 0, 0, n)) AS own,
        sum(if(batch_no = 0, n, 0)) AS base
    FROM (SELECT DISTINCT batch_no AS delivery FROM award_updates)
    JOIN counts ON batch_no IN (0, delivery) GROUP BY ALL),
shares AS (
    SELECT *, sum(difference) OVER (
        PARTITION BY delivery, column_name ORDER BY try_cast(val AS DOUBLE)) AS cumulated
    FROM (
        SELECT *, if(val IS NULL, NULL, own / nullif(sum(own) OVER alike, 0)
            - base / nullif(sum(base) OVER alike, 0)) AS difference
        FROM paired WINDOW alike AS (PARTITION BY delivery, column_name, val IS NULL)))
SELECT delivery AS batch_no, column_name,
    100 * sum(if(val IS NULL, own, 0)) / sum(own) AS missing_pct,
    100 * sum(if(val IS NULL, base, 0)) / nullif(sum(base), 0) AS base_missing_pct,
    sum(if(val IS NOT NULL AND base = 0, own, 0))::BIGINT AS unseen_rows,
    CASE WHEN column_name LIKE '%value_euro%' THEN max(abs(cumulated))
         WHEN column_name IN ('year', 'top_type', 'type_of_contract', 'iso_country_code',
            'cae_type', 'b_fra_agreement', 'b_contractor_sme', 'crit_code')
            THEN sum(abs(difference)) / 2 END AS distance
FROM shares GROUP BY delivery, column_name
