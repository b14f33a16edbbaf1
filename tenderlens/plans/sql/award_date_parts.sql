-- uses: clean_awards
SELECT row_no, dt_award, award_year, award_quarter, award_month FROM clean_awards
