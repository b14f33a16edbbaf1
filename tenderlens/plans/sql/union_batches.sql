-- uses: received_rows
SELECT row_number() OVER (ORDER BY batch_no, row_no, update_no) - 1 AS row_index,
    * EXCLUDE (row_no, update_no, received_at)
FROM received_rows
