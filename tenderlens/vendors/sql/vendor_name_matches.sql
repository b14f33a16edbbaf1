-- Two different names are one edit apart if, somewhere, all before that place is equal and all
-- after it is equal too. DuckDB's levenshtein counts bytes, so it is of no use here.
-- uses: spellings
SELECT member_country, a.name_key AS name_key_a, b.name_key AS name_key_b,
    a.row_count AS rows_a, b.row_count AS rows_b
FROM spellings a JOIN spellings b USING (member_country)
WHERE a.name_key < b.name_key AND length(a.name_key) >= 8 AND length(b.name_key) >= 8
    AND abs(length(a.name_key) - length(b.name_key)) <= 1
    AND (left(a.name_key, 4) = left(b.name_key, 4) OR right(a.name_key, 4) = right(b.name_key, 4))
    AND list_bool_or(list_transform(
        range(greatest(length(a.name_key), length(b.name_key))),
        lambda place: left(a.name_key, place) = left(b.name_key, place)
            AND substr(a.name_key, place + 1 + (length(a.name_key) >= length(b.name_key))::INT)
              = substr(b.name_key, place + 1 + (length(b.name_key) >= length(a.name_key))::INT)))
