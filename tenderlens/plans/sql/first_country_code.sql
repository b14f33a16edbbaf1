-- uses: repaired_rows
SELECT row_no, win_country_code FROM repaired_rows WHERE batch_no = 0
