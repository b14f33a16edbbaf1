-- uses: reporting_scope
SELECT *,
    total_contracts / nullif(lag(total_contracts, 12) OVER in_time, 0) AS contracts_ratio,
    total_value_eur / nullif(lag(total_value_eur, 12) OVER in_time, 0) AS value_ratio,
    if(count(*) OVER past_year = 12, sum(total_contracts) OVER past_year, NULL)::BIGINT
        AS rolling_contracts,
    if(count(*) OVER past_year = 12, sum(total_value_eur) OVER past_year, NULL) AS rolling_value_eur
FROM (
    SELECT buyer_country, award_year, award_month, count(notice_id) AS total_contracts,
        coalesce(sum(contract_value_eur), 0) AS total_value_eur
    FROM (
        SELECT buyer_country, (2018 + n // 12)::INT AS award_year, (n % 12 + 1)::INT AS award_month
        FROM (SELECT DISTINCT buyer_country, unnest(range(72)) AS n FROM reporting_scope))
    LEFT JOIN reporting_scope USING (buyer_country, award_year, award_month)
    GROUP BY ALL)
WINDOW in_time AS (PARTITION BY buyer_country ORDER BY award_year, award_month),
    past_year AS (PARTITION BY buyer_country ORDER BY award_year, award_month ROWS 11 PRECEDING)
