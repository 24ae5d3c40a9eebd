-- uses: catalogues, polls
SELECT polled_at, previous_at AS compared_with, later.* EXCLUDE (polled_at, row_id)
FROM catalogues later JOIN polls USING (polled_at)
WHERE previous_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM catalogues earlier
    WHERE earlier.polled_at = previous_at AND earlier.ccm2_id IS NOT DISTINCT FROM later.ccm2_id)
