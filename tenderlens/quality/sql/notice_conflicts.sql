-- uses: filter_cancelled, raw_cells
SELECT id_notice_can, column_name, count(DISTINCT [value_text]) AS distinct_values,
    count(*) AS row_count,
    count(*) FILTER (value_text IS DISTINCT FROM first_text) AS differing_rows
FROM (
    SELECT id_notice_can, column_name, value_text,
        first_value(value_text) OVER (PARTITION BY id_notice_can, column_name ORDER BY row_no)
            AS first_text
    FROM filter_cancelled
    JOIN (
        SELECT * REPLACE (
            if(column_name = 'value_euro_fin_2' AND value_text = '-0.0', '0.0', value_text)
                AS value_text)
        FROM raw_cells) USING (row_no)
    WHERE id_notice_can IS NOT NULL
        AND column_name IN ('year', 'iso_country_code', 'top_type', 'cpv', 'value_euro_fin_2'))
GROUP BY ALL
HAVING distinct_values > 1
