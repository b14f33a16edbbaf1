-- uses: reporting_scope
SELECT *,
    round(1e4 * total_value_eur / sum(total_value_eur) OVER (PARTITION BY award_year)) / 100
        AS pct_of_year
FROM (
    SELECT award_year, cpv_category_name, count(notice_id) AS total_contracts,
        sum(contract_value_eur) AS total_value_eur
    FROM reporting_scope GROUP BY ALL)
