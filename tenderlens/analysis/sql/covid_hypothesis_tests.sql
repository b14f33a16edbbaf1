-- uses: studied_notices
WITH tests AS (
    FROM (VALUES ('direct'), ('single_bidder'), ('sme')) outcomes(outcome),
        (VALUES ('covid'), ('post_covid')) periods(later)),
strata AS (
    SELECT outcome, later, count(*) AS n,
        count(*) FILTER (covid_period = later AND yes) AS a,
        count(*) FILTER (covid_period = later AND NOT yes) AS b,
        count(*) FILTER (covid_period <> later AND yes) AS c,
        count(*) FILTER (covid_period <> later AND NOT yes) AS d
    FROM (
        SELECT *, CASE outcome
            WHEN 'direct' THEN procedure_category = 'direct'
            WHEN 'sme' THEN is_sme_bool
            ELSE if(number_of_offers >= 1, number_of_offers = 1, NULL) END AS yes
        FROM studied_notices JOIN tests ON covid_period IN (later, 'pre_covid'))
    WHERE yes IS NOT NULL AND buyer_country IS NOT NULL AND buyer_name IS NOT NULL
        AND cpv_division IS NOT NULL
    GROUP BY outcome, later, buyer_country, buyer_name, cpv_division
    HAVING count(DISTINCT covid_period) = 2),
pooled AS (
    SELECT outcome, later, count(n) AS stratum_count, coalesce(sum(n), 0)::BIGINT AS total_contracts,
        sum(a * d / n) AS r, sum(b * c / n) AS s,
        sum((a + d) * a * d / n / n) AS pr, sum((b + c) * b * c / n / n) AS qs,
        sum(((a + d) * b * c + (b + c) * a * d) / n / n) AS mixed
    FROM tests LEFT JOIN strata USING (outcome, later) GROUP BY outcome, later)
SELECT outcome, later AS covid_period, stratum_count, total_contracts,
    r / nullif(s, 0) AS odds_ratio,
    odds_ratio * exp(-1.96 * error) AS ci_low, odds_ratio * exp(1.96 * error) AS ci_high
FROM (
    SELECT *, if(r * s > 0, sqrt((pr / r / r + mixed / r / s + qs / s / s) / 2), NULL) AS error
    FROM pooled)
