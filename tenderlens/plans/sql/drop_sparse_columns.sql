-- uses: raw_rows
SELECT * EXCLUDE (
    iso_country_code_all, eu_inst_code, b_accelerated, info_on_non_award, fra_estimated,
    number_tenders_non_eu, number_tenders_other_eu, win_nationalid)
FROM raw_rows
