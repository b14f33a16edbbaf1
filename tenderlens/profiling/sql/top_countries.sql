-- uses: raw_rows
SELECT iso_country_code, count(DISTINCT id_notice_can) AS unique_contracts,
    coalesce(sum(value_euro_fin_2), 0) / 1e9 AS total_value_bn
FROM raw_rows
WHERE iso_country_code IS NOT NULL
GROUP BY ALL
ORDER BY unique_contracts DESC, iso_country_code
LIMIT 15
