-- uses: filter_cancelled
SELECT row_no, member_no::INT AS member_no, piece[1] AS member_name, name_key,
    nullif(nullif(piece[2], ''), 'nan') AS member_country,
    nullif(nullif(piece[3], ''), 'nan') AS national_id,
    if(lot_value > 0, least(lot_value, 103891989), NULL) / count(*) OVER (PARTITION BY row_no)
        AS share_eur
FROM (
    SELECT row_no, member_no, award_value_euro_fin_1 AS lot_value,
        list_transform([win_name, win_country_code, win_nationalid], lambda joined: regexp_replace(
            string_split(joined, '---')[member_no], '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
        )) AS piece,
        regexp_replace(replace(lower(piece[1]), 'ς', 'σ'), '[^\pL\p{Nd}]', '', 'g') AS name_key
    FROM (
        SELECT *, generate_subscripts(string_split(win_name, '---'), 1) AS member_no
        FROM filter_cancelled))
WHERE name_key <> ''
