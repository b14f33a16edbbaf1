-- uses: clean_awards
SELECT * FROM clean_awards
