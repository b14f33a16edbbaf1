-- uses: raw_rows
SELECT year, median(value_euro_fin_2) AS median_value, avg(value_euro_fin_2) AS mean_value,
    sum(value_euro_fin_2) AS total_value, round_even(total_value / 1e7, 0) / 100 AS total_value_bn
FROM raw_rows
WHERE year IS NOT NULL AND value_euro_fin_2 > 0
GROUP BY year
