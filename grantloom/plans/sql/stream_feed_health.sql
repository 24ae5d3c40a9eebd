-- uses: checks, stored
SELECT programme, make_timestamp(epoch_us(checked_at))::DATE AS check_day, count(*) AS check_count,
       count(*) - count(published_at) AS failed_count,
       count(published_at) FILTER (stored_version IS NULL OR stored_version < published_at) AS newer_count,
       max(published_at) AS latest_version
FROM checks LEFT JOIN stored USING (source_id)
GROUP BY ALL
