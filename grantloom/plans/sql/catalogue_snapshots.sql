-- uses: catalogues
SELECT snapshot_date, catalogues.* EXCLUDE (polled_at, row_id)
FROM catalogues
JOIN (
    SELECT make_timestamp(epoch_us(polled_at))::DATE AS snapshot_date, max(polled_at) AS last_poll
    FROM feed_topics
    GROUP BY 1) ON polled_at = last_poll
