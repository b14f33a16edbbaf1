-- uses: clean_awards
SELECT award_year, count(*) AS row_count, 41 AS column_count FROM clean_awards GROUP BY award_year
