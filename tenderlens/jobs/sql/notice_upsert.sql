-- uses: notice_versions
SELECT * EXCLUDE (is_withdrawn)
FROM notice_versions
QUALIFY batch_no = max(batch_no) OVER (PARTITION BY notice_id) AND NOT is_withdrawn
