-- uses: catalogues, polls
WITH RECURSIVE lacking AS (
    SELECT later.polled_at, earlier.polled_at AS compared_with, count(*) AS new_count
    FROM catalogues later JOIN polls earlier ON earlier.polled_at < later.polled_at
    WHERE NOT EXISTS (
        SELECT 1 FROM catalogues c
        WHERE c.polled_at = earlier.polled_at AND c.ccm2_id IS NOT DISTINCT FROM later.ccm2_id)
    GROUP BY ALL),
decisions AS (
    SELECT polled_at, previous_at AS compared_with, NULL::BIGINT AS new_count, true AS publish
    FROM polls WHERE poll_no = 1
    UNION ALL
    SELECT p.polled_at, if(d.publish, d.polled_at, d.compared_with), coalesce(l.new_count, 0), l.new_count IS NOT NULL
    FROM decisions d
    JOIN polls p ON p.previous_at = d.polled_at
    LEFT JOIN lacking l ON l.polled_at = p.polled_at AND l.compared_with = if(d.publish, d.polled_at, d.compared_with))
SELECT polled_at, compared_with, (SELECT count(*) FROM catalogues c WHERE c.polled_at = d.polled_at) AS topic_count,
       new_count, publish
FROM decisions d
