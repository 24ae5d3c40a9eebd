-- uses: catalogues
SELECT * EXCLUDE (polled_at, row_id), min(polled_at) OVER topic AS first_seen, polled_at AS last_seen,
       count(*) OVER topic AS poll_count, polled_at < (SELECT max(polled_at) FROM feed_topics) AS withdrawn
FROM catalogues
WINDOW topic AS (PARTITION BY ccm2_id)
QUALIFY polled_at = max(polled_at) OVER topic
