-- uses: raw_cells
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY row_no))::INT AS sample_no, value_text
FROM raw_cells
WHERE value_text IS NOT NULL AND column_name IN ('dt_dispatch', 'dt_award', 'cpv')
QUALIFY sample_no <= if(column_name = 'cpv', 10, 5)
