-- uses: reporting_scope
SELECT award_year, covid_period,
    count(notice_id) AS total_contracts,
    count(*) FILTER (is_sme) AS sme_contracts,
    count(*) FILTER (NOT is_sme) AS non_sme_contracts,
    round(1e4 * sme_contracts / nullif(count(is_sme), 0)) / 100 AS sme_rate_pct
FROM reporting_scope
GROUP BY award_year, covid_period
