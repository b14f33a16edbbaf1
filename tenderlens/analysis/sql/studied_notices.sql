-- The notices with an id that were awarded in the years under study.
-- uses: dated_notices
SELECT * FROM dated_notices WHERE notice_id IS NOT NULL
