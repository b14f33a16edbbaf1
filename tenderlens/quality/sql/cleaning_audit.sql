-- uses: clean_awards
SELECT raw.year, count(*) AS rows_read,
    count(*) FILTER (NOT kept) AS cancelled_rows,
    count(*) FILTER (kept) AS rows_kept,
    count(raw.dt_dispatch) FILTER (kept) - count(clean.dt_dispatch) AS bad_dispatch_dates,
    count(raw.dt_award) FILTER (kept) - count(clean.dt_award) AS bad_award_dates,
    count(raw.value_euro_fin_2) FILTER (kept) - count(clean.value_euro_fin_2) AS values_nulled,
    count(*) FILTER (raw.value_euro_fin_2 > clean.value_euro_fin_2) AS values_capped,
    coalesce(sum(raw.value_euro_fin_2 - clean.value_euro_fin_2), 0) AS value_removed_eur,
    count(*) FILTER (kept AND raw.win_country_code IS DISTINCT FROM clean.win_country_code)
        AS country_codes_changed,
    count(*) FILTER (is_first_award) AS first_awards
FROM (SELECT *, cancelled IS DISTINCT FROM 1 AS kept FROM raw_rows) raw
LEFT JOIN clean_awards clean USING (row_no)
GROUP BY raw.year
