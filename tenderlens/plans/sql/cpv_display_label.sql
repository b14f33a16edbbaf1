-- uses: clean_awards, division_labels
SELECT row_no, cpv_division, coalesce(display_name, 'Other') AS category_name,
    cpv_division || ' — ' || category_name AS label
FROM clean_awards LEFT JOIN division_labels ON division = cpv_division
