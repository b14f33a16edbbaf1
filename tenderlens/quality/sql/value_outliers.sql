-- uses: clean_awards
SELECT id_notice_can, cpv_division, value_euro_fin_2, exp(m) AS typical_value_eur,
    0.6745 * (x - m) / nullif(median(abs(x - m)) OVER (PARTITION BY cpv_division), 0) AS robust_z
FROM (
    SELECT raw.id_notice_can, cpv_division, raw.value_euro_fin_2, ln(raw.value_euro_fin_2) AS x,
        median(x) OVER (PARTITION BY cpv_division) AS m
    FROM raw_rows raw JOIN clean_awards USING (row_no)
    WHERE is_first_award AND raw.id_notice_can IS NOT NULL AND raw.cpv IS NOT NULL
        AND raw.value_euro_fin_2 > 0)
QUALIFY abs(robust_z) > 3.5
