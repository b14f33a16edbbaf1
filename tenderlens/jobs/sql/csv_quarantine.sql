-- uses: csv_cells
SELECT record_id, file_name,
    if(len(fields) > len(header), 'surplus_fields', 'missing_fields') AS problem,
    '' AS column_name, record_text AS raw_text
FROM split_records
WHERE record_text <> '' AND len(fields) <> len(header)
UNION ALL
SELECT record_id, file_name, 'bad_number', column_name, raw_text
FROM csv_cells
WHERE raw_text IS NOT NULL AND value_text IS NULL
UNION ALL
SELECT record_id, file_name, 'bad_date', column_name, raw_text
FROM csv_cells
WHERE column_name IN ('dt_dispatch', 'dt_award') AND raw_text IS NOT NULL
    AND try_strptime(regexp_extract(raw_text, '^\d\d?/\d\d?/\d\d$'), '%d/%m/%y') IS NULL
