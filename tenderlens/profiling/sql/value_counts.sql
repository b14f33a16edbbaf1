-- uses: value_frequencies
SELECT * FROM value_frequencies
WHERE column_name IN ('win_country_code', 'win_name') AND value_rank <= 10
UNION ALL
SELECT 'year', (row_number() OVER (ORDER BY year))::INT, year::VARCHAR, count(*)
FROM award_rows WHERE year IS NOT NULL GROUP BY year
