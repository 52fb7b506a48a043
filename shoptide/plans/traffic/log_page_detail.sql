-- uses: dated_page_views
SELECT * EXCLUDE (dt, stt, edt, actions, displays) FROM dated_page_views
