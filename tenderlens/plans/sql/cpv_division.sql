-- uses: clean_awards
SELECT row_no, cpv, cpv_division, left(lpad(cpv::VARCHAR, 8, '0'), 2) AS padded_division
FROM clean_awards
