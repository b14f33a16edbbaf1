-- uses: received_rows
SELECT DISTINCT update_no, id_notice_can, left(cpv::VARCHAR, 2) AS cpv_division,
    award_value_euro_fin_1,
    quantile_cont(if(batch_no = 0, award_value_euro_fin_1, NULL), 0.99::DOUBLE)
        OVER (PARTITION BY left(cpv::VARCHAR, 2)) AS threshold_eur
FROM received_rows
WHERE cancelled IS DISTINCT FROM 1 AND cpv IS NOT NULL AND award_value_euro_fin_1 > 0
QUALIFY batch_no > 0 AND award_value_euro_fin_1 > threshold_eur
