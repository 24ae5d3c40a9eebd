-- The catalogue of the newest poll.
-- uses: catalogues
SELECT * FROM catalogues WHERE polled_at = (SELECT max(polled_at) FROM feed_topics)
