-- uses: build_marts
SELECT model AS mart, count(notice_id) AS notice_count,
    count(notice_id) FILTER (reason = 'undated') AS undated,
    count(notice_id) FILTER (reason = 'out of range') AS out_of_range,
    count(notice_id) FILTER (reason = 'missing key') AS missing_key,
    total_contracts AS mart_contracts, coalesce(total_value_eur, 0) AS mart_value_eur,
    coalesce(sum(contract_value_eur) FILTER (reason IS NOT NULL), 0) AS excluded_value_eur
FROM (
    SELECT *, CASE
        WHEN award_year IS NULL THEN 'undated'
        WHEN award_year NOT BETWEEN 2018 AND 2023 THEN 'out of range'
        WHEN model IN ('mart_spending_overview', 'mart_sme_participation') AND buyer_country IS NULL
            OR model = 'mart_vendor_concentration' AND vendor_name IS NULL THEN 'missing key'
        END AS reason
    FROM build_marts LEFT JOIN enriched_notices ON true
    WHERE layer = 'MARTS')
GROUP BY ALL
