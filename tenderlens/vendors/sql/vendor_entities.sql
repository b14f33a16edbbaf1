-- uses: vendor_name_matches
WITH RECURSIVE links AS (
    SELECT member_country, name_key_a AS one, name_key_b AS other FROM vendor_name_matches
    UNION SELECT member_country, name_key_b, name_key_a FROM vendor_name_matches
    UNION SELECT member_country, a.name_key, b.name_key
    FROM (SELECT DISTINCT member_country, national_id, name_key FROM award_winners) a
    JOIN (SELECT DISTINCT member_country, national_id, name_key FROM award_winners) b
    USING (member_country, national_id)
), reach AS (
    SELECT member_country, name_key, name_key AS one FROM spellings
    UNION SELECT member_country, name_key, other FROM reach JOIN links USING (member_country, one))
SELECT member_country, name_key, min(one) AS entity_key, count(*) AS entity_size
FROM reach
GROUP BY ALL
