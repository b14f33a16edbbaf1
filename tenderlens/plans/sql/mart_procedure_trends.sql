-- uses: dated_notices
SELECT award_year, covid_period, buyer_country, procedure_type, procedure_category,
    count(notice_id) AS total_contracts,
    sum(contract_value_eur) AS total_value_eur,
    avg(contract_value_eur) AS avg_value_eur,
    avg(number_of_offers) AS avg_offers,
    count(*) FILTER (number_of_offers = 1) AS single_bidder_contracts
FROM dated_notices
GROUP BY ALL
