-- The catalogue of every poll.
-- uses: pillar_listings
SELECT * FROM pillar_listings QUALIFY row_id = min(row_id) OVER (PARTITION BY polled_at, ccm2_id)
