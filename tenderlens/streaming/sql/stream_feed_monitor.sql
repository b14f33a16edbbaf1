-- uses: received_rows
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day,
    count(*) AS delivered_rows,
    count(DISTINCT update_no) AS distinct_rows,
    count(DISTINCT update_no) FILTER (cancelled = 1) AS cancelled_rows,
    count(DISTINCT kept) FILTER (id_notice_can IS NULL OR year IS NULL OR iso_country_code IS NULL)
        AS null_key_rows,
    count(DISTINCT kept) FILTER (top_type IS NULL) AS null_procedure_rows,
    count(DISTINCT kept) FILTER (year NOT BETWEEN 2018 AND 2023) AS bad_year_rows,
    count(DISTINCT kept) FILTER (value_euro_fin_2 <= 0 OR value_euro_fin_2 > 103891989)
        AS bad_value_rows
FROM (SELECT *, if(cancelled = 1, NULL, update_no) AS kept FROM received_rows WHERE batch_no > 0)
GROUP BY ALL
