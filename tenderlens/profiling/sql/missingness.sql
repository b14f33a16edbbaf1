-- uses: schema_profile
SELECT column_name, data_type, row_count - filled_count AS missing_count,
    coalesce(round_even(1e4 * missing_count / nullif(row_count, 0), 0) / 100, 0) AS missing_pct
FROM schema_profile
