-- The name and type of each source column.
SELECT column_name, column_type
FROM (DESCRIBE SELECT * EXCLUDE (update_no, batch_no, received_at) FROM award_updates)
