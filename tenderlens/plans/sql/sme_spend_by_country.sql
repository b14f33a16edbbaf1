-- uses: reporting_scope
SELECT buyer_country,
    round(sum(contract_value_eur) / 1e7) / 100 AS total_value_bn_eur,
    round(sum(contract_value_eur) FILTER (is_sme) / 1e4) / 100 AS sme_value_mn_eur,
    round(1e4 * sum(contract_value_eur) FILTER (is_sme) / sum(contract_value_eur)) / 100
        AS sme_value_pct
FROM reporting_scope
GROUP BY ALL
