-- Every version of every notice with its categories, and whether it stands in the end.
-- uses: notice_versions, procedure_labels, division_labels
SELECT notice_versions.*,
    value_band AS value_band_derived,
    coalesce(openness, 'other') AS procedure_category,
    is_sme AS is_sme_bool,
    is_framework AS is_framework_bool,
    coalesce(mart_name, 'Other') AS cpv_category_name,
    batch_no = max(batch_no) OVER (PARTITION BY notice_id) AND NOT is_withdrawn AS is_current
FROM notice_versions
LEFT JOIN procedure_labels ON code = procedure_type
LEFT JOIN division_labels ON division = cpv_division
