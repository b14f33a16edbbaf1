-- uses: repaired_rows
SELECT row_no, value_euro_fin_2, award_value_euro_fin_1 FROM repaired_rows WHERE batch_no = 0
