-- uses: vendor_entities
SELECT
    (row_number() OVER (ORDER BY round(total_value_eur, 2) DESC, member_country, entity_key))::INT
        AS vendor_rank,
    *, 100 * total_value_eur / sum(total_value_eur) OVER () AS pct_of_total_spend
FROM (
    SELECT member_country, entity_key,
        first(member_name ORDER BY uses DESC, member_name) AS vendor_name,
        count(DISTINCT member_name) AS name_count, count(DISTINCT row_no) AS award_count,
        sum(share_eur) AS total_value_eur
    FROM (
        SELECT *, count(*) OVER (PARTITION BY member_country, entity_key, member_name) AS uses
        FROM award_winners JOIN vendor_entities USING (member_country, name_key)
        WHERE share_eur IS NOT NULL)
    GROUP BY ALL)
QUALIFY vendor_rank <= 20
