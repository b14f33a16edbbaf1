-- uses: filter_cancelled, value_distribution, missingness_analysis
SELECT year, count(*) AS row_count,
    count(*) FILTER (value_euro_fin_2 > value_cap) AS values_capped,
    sum(least(value_euro_fin_2, value_cap)) FILTER (value_euro_fin_2 > 0) AS total_value_eur,
    sum(least(award_value_euro_fin_1, value_cap)) FILTER (award_value_euro_fin_1 > 0)
        AS total_award_value_eur,
    value_cap, dropped_columns
FROM (
    SELECT *, (SELECT p99_value FROM value_distribution) AS value_cap,
        (SELECT coalesce(string_agg(column_name, ',' ORDER BY column_name), '')
         FROM missingness_analysis WHERE tier = 'high') AS dropped_columns
    FROM filter_cancelled)
GROUP BY ALL
