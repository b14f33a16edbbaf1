-- uses: missingness_analysis
SELECT column_name, tier, tier_size FROM missingness_analysis
