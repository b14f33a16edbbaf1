-- uses: reporting_scope
SELECT *, round(1e4 * total_value_eur / sum(total_value_eur) OVER ()) / 100 AS pct_of_total_spend
FROM (
    SELECT cpv_category_name, count(notice_id) AS total_contracts,
        sum(contract_value_eur) AS total_value_eur
    FROM reporting_scope GROUP BY ALL)
