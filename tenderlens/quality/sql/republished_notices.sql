-- uses: notices
SELECT notice_id, min(notice_id) OVER alike AS original_notice_id,
    count(*) OVER alike AS set_size, contract_value_eur
FROM notices
WHERE COLUMNS(['notice_id', 'buyer_country', 'buyer_name', 'cpv_code', 'award_date',
    'contract_value_eur', 'vendor_name']) IS NOT NULL
WINDOW alike AS (
    PARTITION BY buyer_country, buyer_name, cpv_code, award_date, contract_value_eur, vendor_name)
QUALIFY notice_id > original_notice_id
