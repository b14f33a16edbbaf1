-- uses: clean_awards
SELECT 'non_negative' AS check_name, column_name, 'error' AS severity, violations,
    if(violations = 0, 'pass', 'fail') AS status
FROM (
    SELECT count(*) FILTER (value_euro_fin_2 < 0) AS value_euro_fin_2,
        count(*) FILTER (award_value_euro_fin_1 < 0) AS award_value_euro_fin_1
    FROM clean_awards)
UNPIVOT (violations FOR column_name IN (COLUMNS(*)))
