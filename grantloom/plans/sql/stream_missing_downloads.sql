-- uses: checks, stored
SELECT c.check_id, c.source_id, checked_at, published_at, landed_at, landed_at IS NULL AS missed
FROM checks c
LEFT JOIN stored USING (source_id)
LEFT JOIN export_archives a ON a.check_id = c.check_id AND landed_at BETWEEN checked_at AND checked_at + INTERVAL 1 HOUR
WHERE published_at IS NOT NULL AND (stored_version IS NULL OR stored_version < published_at)
