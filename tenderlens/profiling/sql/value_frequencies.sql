-- The rows of each value of each raw column, and the value's rank within the column.
-- uses: raw_cells
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value_text))::INT
        AS value_rank,
    value_text, count(*) AS row_count
FROM raw_cells
WHERE value_text IS NOT NULL
GROUP BY column_name, value_text
