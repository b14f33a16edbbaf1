-- uses: missingness
SELECT *, count(*) OVER (PARTITION BY tier) AS tier_size
FROM (
    SELECT *, if(missing_pct >= 70, 'high', if(missing_pct = 0, 'complete', 'medium')) AS tier
    FROM missingness)
