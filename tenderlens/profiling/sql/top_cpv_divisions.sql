-- uses: division_labels
SELECT cpv_division, unique_contracts, coalesce(display_name, 'Other') AS category_name,
    cpv_division || ' — ' || category_name AS label
FROM (
    SELECT left(cpv::VARCHAR, 2) AS cpv_division, count(DISTINCT id_notice_can) AS unique_contracts
    FROM award_rows WHERE cpv IS NOT NULL GROUP BY ALL)
LEFT JOIN division_labels ON division = cpv_division
ORDER BY unique_contracts DESC, cpv_division
LIMIT 15
