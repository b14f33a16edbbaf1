-- uses: staged_awards, notices, mart_spending_overview, mart_monthly_trends
-- uses: mart_procedure_trends, mart_sme_participation, mart_vendor_concentration
SELECT 'staged_awards' AS model, 'STAGING' AS layer, 'view' AS stored_as, count(*) AS row_count,
    count(notice_id) AS total_contracts, sum(contract_value_eur) AS total_value_eur
FROM staged_awards
UNION ALL
SELECT 'notices', 'STAGING', 'view', count(*), count(notice_id), sum(contract_value_eur)
FROM notices
UNION ALL
SELECT 'enriched_notices', 'STAGING', 'view', count(*), count(notice_id), sum(contract_value_eur)
FROM enriched_notices
UNION ALL
SELECT 'mart_spending_overview', 'MARTS', 'table', count(*),
    coalesce(sum(total_contracts), 0)::BIGINT, sum(total_value_eur)
FROM mart_spending_overview
UNION ALL
SELECT 'mart_monthly_trends', 'MARTS', 'table', count(*),
    coalesce(sum(total_contracts), 0)::BIGINT, sum(total_value_eur)
FROM mart_monthly_trends
UNION ALL
SELECT 'mart_procedure_trends', 'MARTS', 'table', count(*),
    coalesce(sum(total_contracts), 0)::BIGINT, sum(total_value_eur)
FROM mart_procedure_trends
UNION ALL
SELECT 'mart_sme_participation', 'MARTS', 'table', count(*),
    coalesce(sum(total_contracts), 0)::BIGINT, sum(total_value_eur)
FROM mart_sme_participation
UNION ALL
SELECT 'mart_vendor_concentration', 'MARTS', 'table', count(*),
    coalesce(sum(total_contracts), 0)::BIGINT, sum(total_value_eur)
FROM mart_vendor_concentration
