-- uses: pillar_listings
SELECT ccm2_id, polled_at AS first_seen, topic_id, call_id
FROM pillar_listings
QUALIFY row_number() OVER (PARTITION BY ccm2_id ORDER BY polled_at, row_id) = 1
