-- uses: repaired_rows
SELECT row_no, dt_dispatch, dt_award FROM repaired_rows WHERE batch_no = 0
