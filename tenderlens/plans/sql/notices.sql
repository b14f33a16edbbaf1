-- uses: notice_versions
SELECT * EXCLUDE (batch_no, is_withdrawn) FROM notice_versions WHERE batch_no = 0
