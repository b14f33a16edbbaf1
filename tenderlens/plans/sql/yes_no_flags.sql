-- uses: clean_awards
SELECT row_no, b_contractor_sme, is_sme, b_fra_agreement, is_framework FROM clean_awards
