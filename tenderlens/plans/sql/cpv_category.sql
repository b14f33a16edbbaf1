-- uses: clean_awards, division_labels
SELECT row_no, cpv_division, coalesce(mart_name, 'Other') AS cpv_category_name
FROM clean_awards LEFT JOIN division_labels ON division = cpv_division
