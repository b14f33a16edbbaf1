-- uses: value_frequencies
SELECT *, 1e2 * row_count / (SELECT count(*) FROM award_rows) AS pct_of_rows,
    count(*) OVER (PARTITION BY column_name) AS distinct_count
FROM value_frequencies
WHERE column_name IN ('year', 'top_type', 'type_of_contract', 'iso_country_code', 'cae_type',
    'b_fra_agreement', 'b_contractor_sme', 'crit_code')
QUALIFY value_rank <= 5
