-- uses: checks, stored
SELECT source_id, remote_version, stored_version,
       stored_version IS NULL OR coalesce(remote_version > stored_version, false) AS stale
FROM (
    SELECT source_id, last(published_at ORDER BY checked_at, check_id) AS remote_version
    FROM checks
    GROUP BY source_id)
FULL JOIN stored USING (source_id)
