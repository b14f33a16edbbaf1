-- uses: notice_versions
SELECT notice_id, batch_no AS from_batch,
    lead(batch_no) OVER (PARTITION BY notice_id ORDER BY batch_no) AS to_batch,
    is_withdrawn, unnest(state)
FROM (
    SELECT notice_id, batch_no, is_withdrawn, if(is_withdrawn, NULL, struct_pack(
        award_date, buyer_country, procedure_type, contract_value_eur, vendor_name)) AS state
    FROM notice_versions
    WHERE notice_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY notice_id ORDER BY batch_no)
    QUALIFY row_number() OVER in_order = 1 OR state IS DISTINCT FROM lag(state) OVER in_order)
