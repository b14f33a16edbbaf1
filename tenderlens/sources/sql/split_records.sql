-- Every CSV record with its unquoted fields and its file's lower-case header.
SELECT *, record_id = min(record_id) OVER in_file AS is_header,
    list_transform(arg_min(fields, record_id) OVER in_file, lambda name: lower(name)) AS header
FROM (
    SELECT *, list_transform(
        regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"[^,]*|[^,]*),', 1),
        lambda field: replace(regexp_extract(field, '^"((?:[^"]|"")*)"?', 1), '""', '"')
            || regexp_replace(field, '^"(?:[^"]|"")*"?', '')) AS fields
    FROM export_records)
WINDOW in_file AS (PARTITION BY file_name)
