-- uses: catalogues, polls
SELECT ccm2_id, (row_number() OVER (PARTITION BY ccm2_id ORDER BY min(polled_at)))::INTEGER AS version,
       min(polled_at) AS valid_from, last(next_at ORDER BY polled_at) AS valid_to,
       status, open_date, close_date, s2_date, topic_title
FROM (
    SELECT *, poll_no - row_number() OVER (
        PARTITION BY ccm2_id, status, open_date, close_date, s2_date, topic_title ORDER BY polled_at) AS run
    FROM catalogues JOIN polls USING (polled_at)
    WHERE ccm2_id IS NOT NULL)
GROUP BY ccm2_id, run, status, open_date, close_date, s2_date, topic_title
