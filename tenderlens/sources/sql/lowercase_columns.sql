-- uses: clean_awards
SELECT * REPLACE (
    strftime(dt_dispatch, '%Y-%m-%d') AS dt_dispatch,
    strftime(dt_award, '%Y-%m-%d') AS dt_award,
    CASE is_sme WHEN true THEN 'Y' WHEN false THEN 'N' END AS is_sme,
    CASE is_framework WHEN true THEN 'Y' WHEN false THEN 'N' END AS is_framework,
    if(is_first_award, 'Y', 'N') AS is_first_award)
FROM clean_awards
