-- uses: clean_awards
SELECT row_no, number_offers, competition_level FROM clean_awards
