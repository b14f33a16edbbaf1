-- uses: notices_by_year
SELECT * FROM notices_by_year
