-- uses: mart_vendor_concentration
SELECT *, min(if(covid_period = 'pre_covid', vendor_rank, NULL))
    OVER (PARTITION BY cpv_category_name, vendor_name, vendor_country) AS pre_covid_rank
FROM (
    SELECT cpv_category_name, covid_period,
        row_number() OVER (league ORDER BY round(spend, 2) DESC, vendor_name, vendor_country)
            AS vendor_rank,
        vendor_name, vendor_country, contracts AS total_contracts, spend AS total_value_eur,
        100 * spend / sum(spend) OVER league AS pct_of_category
    FROM (
        SELECT cpv_category_name, covid_period, vendor_name, vendor_country,
            sum(total_contracts)::BIGINT AS contracts, sum(total_value_eur) AS spend
        FROM mart_vendor_concentration
        WHERE total_value_eur IS NOT NULL AND covid_period <> 'unknown'
        GROUP BY ALL)
    WINDOW league AS (PARTITION BY cpv_category_name, covid_period))
QUALIFY vendor_rank <= 10
