-- uses: split_records, source_columns
SELECT file_name, len(header)::INT AS column_count,
    coalesce(array_to_string(list_filter(
        ['id_notice_can', 'year', 'iso_country_code', 'top_type', 'value_euro_fin_2', 'dt_award'],
        lambda name: name NOT IN header), ','), '') AS missing_required,
    len(list_filter(known, lambda name: name NOT IN header))::INT AS absent_columns,
    len(list_filter(header, lambda name: name NOT IN known))::INT AS unknown_columns,
    if(missing_required = '', 'pass', 'fail') AS status
FROM (SELECT *, (SELECT list(column_name) FROM source_columns) AS known FROM split_records)
WHERE is_header
