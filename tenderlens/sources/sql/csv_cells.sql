-- Each source column of each readable record: its text, and its value if that suits the type.
-- uses: split_records, source_columns
SELECT *,
    CASE WHEN column_type = 'VARCHAR' THEN raw_text
         WHEN NOT regexp_full_match(raw_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN NULL
         WHEN column_type = 'DOUBLE' THEN trim(raw_text)
         WHEN exact <> round(exact) THEN NULL
         WHEN column_type = 'INTEGER' THEN try_cast(exact AS INT)::VARCHAR
         ELSE try_cast(exact AS BIGINT)::VARCHAR END AS value_text
FROM (
    SELECT record_id, file_name, column_name, column_type,
        -- The spellings of a missing field.
        if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None',
            '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'),
            NULL, field) AS raw_text,
        try_cast(trim(field) AS DECIMAL(38, 18)) AS exact
    FROM (
        SELECT *, fields[list_position(header, column_name)] AS field
        FROM split_records LEFT JOIN source_columns ON list_contains(header, column_name)
        WHERE NOT is_header AND record_text <> '' AND len(fields) <= len(header)))
