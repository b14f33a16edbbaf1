-- uses: schema_profile
SELECT column_name, filled_count, 1e2 * filled_count / nullif(row_count, 0) AS coverage_pct,
    median(value_text::DOUBLE) AS median_value,
    avg(value_text::DOUBLE) AS mean_value,
    max(value_text::DOUBLE) AS max_value
FROM schema_profile LEFT JOIN raw_cells USING (column_name)
WHERE contains(column_name, 'value_euro')
GROUP BY ALL
