SELECT load_id, rows_loaded, source_file FROM load_log
UNION ALL
SELECT (SELECT coalesce(max(load_id), 0) FROM load_log) + row_number() OVER (ORDER BY batch_no),
    count(DISTINCT update_no), 'batch_no=' || batch_no
FROM award_updates
GROUP BY batch_no
