-- uses: feed_left_join
SELECT * FROM feed_left_join WHERE sex_ts::HUGEINT - name_ts BETWEEN -2000 AND 2000
