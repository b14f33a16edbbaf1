-- The enriched notices that were awarded in the years under study.
-- uses: enriched_notices
SELECT * FROM enriched_notices WHERE award_year BETWEEN 2018 AND 2023
