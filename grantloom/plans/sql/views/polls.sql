-- The polls in time order.
SELECT polled_at, row_number() OVER w AS poll_no,
       lag(polled_at) OVER w AS previous_at, lead(polled_at) OVER w AS next_at
FROM (SELECT DISTINCT polled_at FROM feed_topics)
WINDOW w AS (ORDER BY polled_at)
