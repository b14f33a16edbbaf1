-- uses: notice_history
SELECT as_of_batch, award_year, count(notice_id) AS total_contracts,
    if(total_contracts = 0, 0, sum(contract_value_eur)) AS total_value_eur
FROM (SELECT 0 AS as_of_batch UNION SELECT batch_no FROM award_updates)
CROSS JOIN (SELECT DISTINCT year(award_date)::INT AS award_year FROM notice_history)
LEFT JOIN notice_history ON year(award_date) = award_year
    AND from_batch <= as_of_batch AND coalesce(as_of_batch < to_batch, true)
WHERE award_year BETWEEN 2018 AND 2023
GROUP BY as_of_batch, award_year
