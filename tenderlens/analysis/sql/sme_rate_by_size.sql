-- uses: studied_notices
WITH bands AS (
    SELECT covid_period, value_band, count(*) AS known_contracts,
        count(*) FILTER (is_sme) AS sme_contracts, 100 * avg(is_sme::INT) AS sme_rate_pct
    FROM studied_notices
    WHERE is_sme IS NOT NULL AND covid_period <> 'unknown'
    GROUP BY ALL)
SELECT *,
    1e2 * known_contracts / sum(known_contracts) OVER (PARTITION BY covid_period) AS band_share_pct,
    (SELECT sum(own.sme_rate_pct * base.known_contracts) / sum(base.known_contracts)
     FROM bands own JOIN bands base USING (value_band)
     WHERE own.covid_period = bands.covid_period AND base.covid_period = 'pre_covid'
    ) AS fixed_mix_rate_pct
FROM bands
