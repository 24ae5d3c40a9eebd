-- uses: stored
SELECT DISTINCT source_id, load_seq, stored_version,
       if(stored_version IS NULL, NULL, TRY_CAST(left(trim(version_text, E' \t\r\n'), 10) AS DATE)) AS stored_day
FROM stored_versions JOIN stored USING (source_id)
QUALIFY load_seq = max(load_seq) OVER (PARTITION BY source_id)
