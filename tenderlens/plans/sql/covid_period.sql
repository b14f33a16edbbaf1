-- uses: clean_awards
SELECT row_no, year, covid_period FROM clean_awards
