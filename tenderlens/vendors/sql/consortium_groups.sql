-- uses: award_winners
WITH RECURSIVE appearances AS (
    SELECT row_no, [member_country, name_key] AS firm
    FROM award_winners WHERE member_country IS NOT NULL
), partners AS (
    SELECT DISTINCT a.firm, b.firm AS partner
    FROM appearances a JOIN appearances b USING (row_no) WHERE a.firm <> b.firm
), labels(firm, smallest) USING KEY (firm) AS (
    SELECT DISTINCT firm, firm FROM partners
    UNION ALL
    SELECT partner, min(changed.smallest)
    FROM labels changed JOIN partners USING (firm)
    JOIN recurring.labels known ON known.firm = partner
    WHERE changed.smallest < known.smallest
    GROUP BY partner)
SELECT firm[1] AS member_country, firm[2] AS name_key, partner_count,
    smallest[1] AS group_country, smallest[2] AS group_key,
    count(*) OVER (PARTITION BY smallest) AS group_size
FROM labels JOIN (SELECT firm, count(*) AS partner_count FROM partners GROUP BY ALL) USING (firm)
