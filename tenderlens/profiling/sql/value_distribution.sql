-- uses: raw_rows
SELECT count(v) AS value_count, 1e2 * count(v) / nullif(count(*), 0) AS coverage_pct,
    min(v) AS min_value, median(v) AS median_value, avg(v) AS mean_value,
    quantile_cont(v, 0.99::DOUBLE) AS p99_value, max(v) AS max_value
FROM (SELECT if(value_euro_fin_2 > 0, value_euro_fin_2, NULL) AS v FROM raw_rows)
