-- Each country and name key, with its rows.
-- uses: award_winners
SELECT member_country, name_key, count(*) AS row_count
FROM award_winners
WHERE member_country IS NOT NULL
GROUP BY ALL
