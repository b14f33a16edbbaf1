-- uses: clean_awards, procedure_labels
SELECT row_no, top_type, coalesce(openness, 'other') AS procedure_category
FROM clean_awards LEFT JOIN procedure_labels ON code = top_type
