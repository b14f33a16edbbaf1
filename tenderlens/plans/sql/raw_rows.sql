-- The raw export with null in place of NaN.
SELECT * REPLACE (
    if(isnan(value_euro), NULL, value_euro) AS value_euro,
    if(isnan(value_euro_fin_1), NULL, value_euro_fin_1) AS value_euro_fin_1,
    if(isnan(value_euro_fin_2), NULL, value_euro_fin_2) AS value_euro_fin_2,
    if(isnan(number_offers), NULL, number_offers) AS number_offers,
    if(isnan(number_tenders_other_eu), NULL, number_tenders_other_eu) AS number_tenders_other_eu,
    if(isnan(number_tenders_non_eu), NULL, number_tenders_non_eu) AS number_tenders_non_eu,
    if(isnan(award_est_value_euro), NULL, award_est_value_euro) AS award_est_value_euro,
    if(isnan(award_value_euro), NULL, award_value_euro) AS award_value_euro,
    if(isnan(award_value_euro_fin_1), NULL, award_value_euro_fin_1) AS award_value_euro_fin_1)
FROM award_rows
