-- uses: raw_cells
SELECT column_position, column_name,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM award_rows) AS row_count,
    (count(*) OVER ())::INT AS column_count,
    coalesce(filled, 0) AS filled_count
FROM (
    SELECT (row_number() OVER ())::INT AS column_position, column_name, column_type
    FROM (DESCRIBE SELECT * EXCLUDE (row_no) FROM award_rows))
LEFT JOIN (SELECT column_name, count(value_text) AS filled FROM raw_cells GROUP BY ALL)
USING (column_name)
