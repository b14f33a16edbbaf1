-- uses: filter_cancelled
SELECT load_id, table_name, rows_loaded, source_file, false AS is_new, NULL::BIGINT AS table_rows
FROM load_log
UNION ALL
SELECT (SELECT coalesce(max(load_id), 0) + 1 FROM load_log), 'TED_CONTRACTS', count(*),
    'ted_can_cleaned.parquet', true, count(*)
FROM filter_cancelled
