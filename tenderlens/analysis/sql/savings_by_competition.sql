-- uses: clean_awards
SELECT covid_period, competition_level, count(*) AS award_count,
    median(award_value_euro / award_est_value_euro) AS median_price_ratio,
    sum(award_value_euro) / sum(award_est_value_euro) AS weighted_price_ratio,
    100 * avg((award_value_euro > award_est_value_euro)::INT) AS overrun_pct
FROM clean_awards
WHERE award_est_value_euro > 0 AND award_est_value_euro <= 103891989
    AND award_value_euro > 0 AND award_value_euro <= 103891989
GROUP BY ALL
