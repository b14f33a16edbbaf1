-- uses: raw_rows
WITH lots AS (
    SELECT *,
        if(isfinite(award_value_euro_fin_1) AND award_value_euro_fin_1 > 0,
            award_value_euro_fin_1, NULL) AS lot_value,
        first_value(win_name) OVER in_notice AS first_vendor,
        first_value(value_euro_fin_2) OVER in_notice AS first_amount
    FROM (SELECT * EXCLUDE (row_no), min(row_no) AS first_row_no FROM raw_rows GROUP BY ALL)
    WHERE id_notice_can IS NOT NULL AND cancelled IS DISTINCT FROM 1
    WINDOW in_notice AS (PARTITION BY id_notice_can ORDER BY first_row_no))
SELECT id_notice_can,
    if(isfinite(first_amount) AND first_amount > 0, first_amount, NULL) AS notice_value_eur,
    count(*) AS lot_count, count(lot_value) AS valued_lots, sum(lot_value) AS lot_value_eur,
    notice_value_eur / lot_value_eur AS value_ratio,
    if(first_vendor IS NULL, NULL,
        100 * sum(if(win_name = first_vendor, coalesce(lot_value, 0), 0)) / lot_value_eur)
        AS first_vendor_pct
FROM lots GROUP BY id_notice_can, first_vendor, first_amount
