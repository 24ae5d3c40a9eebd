-- The version that each source was last loaded with.
SELECT source_id,
       try_strptime(trim(last(version_text ORDER BY load_seq), E' \t\r\n'), '%Y-%m-%d %H:%M:%S %z') AS stored_version
FROM stored_versions
GROUP BY source_id
