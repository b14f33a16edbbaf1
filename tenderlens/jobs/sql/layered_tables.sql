-- uses: enriched_notices
SELECT * FROM enriched_notices
