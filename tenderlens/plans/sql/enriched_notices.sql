-- uses: enriched_versions
SELECT * EXCLUDE (batch_no, is_withdrawn, is_current) FROM enriched_versions WHERE batch_no = 0
