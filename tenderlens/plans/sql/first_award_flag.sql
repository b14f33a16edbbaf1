-- uses: clean_awards
SELECT row_no, id_notice_can, is_first_award FROM clean_awards
