-- Every field of the raw export as text, nulls included.
-- uses: raw_rows
SELECT *
FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM raw_rows)
UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
