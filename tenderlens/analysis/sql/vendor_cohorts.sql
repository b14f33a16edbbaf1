-- uses: mart_vendor_concentration
WITH activity AS (
    SELECT [vendor_name, vendor_country] AS vendor, award_year, total_value_eur,
        min(award_year) OVER (PARTITION BY vendor_name, vendor_country) AS cohort_year
    FROM mart_vendor_concentration)
SELECT cohort_year, award_year, cohort_vendors, count(DISTINCT vendor) AS active_vendors,
    1e2 * active_vendors / cohort_vendors AS retention_pct, sum(total_value_eur) AS total_value_eur
FROM activity
JOIN (SELECT cohort_year, count(DISTINCT vendor) AS cohort_vendors FROM activity GROUP BY ALL)
USING (cohort_year)
GROUP BY cohort_year, award_year, cohort_vendors
