-- uses: schema_profile
SELECT * FROM schema_profile
