-- uses: studied_notices
WITH periods AS (
    SELECT buyer_country, covid_period, count(*) AS total_contracts,
        median(contract_value_eur) AS median_value_eur,
        100 * avg((procedure_category = 'direct')::INT) AS direct_pct,
        100 * avg((number_of_offers = 1)::INT) FILTER (number_of_offers >= 1) AS single_bidder_pct,
        100 * avg(is_sme::INT) AS sme_pct
    FROM studied_notices
    WHERE buyer_country IS NOT NULL AND covid_period <> 'unknown'
    GROUP BY ALL)
SELECT own.*, own.median_value_eur / base.median_value_eur AS median_ratio,
    own.direct_pct / nullif(base.direct_pct, 0) AS direct_ratio
FROM periods own
LEFT JOIN periods base ON base.buyer_country = own.buyer_country AND base.covid_period = 'pre_covid'
