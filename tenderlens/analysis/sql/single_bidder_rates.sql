-- uses: studied_notices
SELECT *, rank() OVER (PARTITION BY buyer_country ORDER BY single_bidder_pct DESC) AS country_rank
FROM (
    SELECT buyer_country, buyer_name, count(*) AS total_contracts,
        count(*) FILTER (number_of_offers = 1) AS single_bidder_contracts,
        1e2 * single_bidder_contracts / total_contracts AS single_bidder_pct,
        100 * avg(market_rate) AS expected_pct
    FROM (
        SELECT *, avg((number_of_offers = 1)::INT)
            OVER (PARTITION BY buyer_country, cpv_category_name) AS market_rate
        FROM studied_notices
        WHERE buyer_country IS NOT NULL AND buyer_name IS NOT NULL
            AND procedure_category <> 'direct' AND number_of_offers >= 1)
    GROUP BY buyer_country, buyer_name)
