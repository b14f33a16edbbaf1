-- uses: clean_awards
SELECT row_no, value_euro_fin_2, value_band FROM clean_awards
