-- uses: clean_awards
SELECT id_notice_can AS notice_id, row_no AS first_row_no,
    count(*) OVER (PARTITION BY id_notice_can) AS award_count,
    dt_award AS award_date, iso_country_code AS buyer_country, top_type AS procedure_type,
    value_euro_fin_2 AS contract_value_eur, win_name AS vendor_name
FROM clean_awards
QUALIFY is_first_award
