-- uses: vendor_values
SELECT vendor_name, vendor_country, row_number() OVER ranking AS vendor_rank,
    spend AS total_value_eur,
    100 * sum(spend) OVER ranking / sum(spend) OVER () AS cumulative_spend_pct,
    1e2 * vendor_rank / count(*) OVER () AS cumulative_vendor_pct
FROM vendor_values
WINDOW ranking AS (ORDER BY round(spend, 2) DESC, vendor_name, vendor_country)
