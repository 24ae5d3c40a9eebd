-- uses: catalogues
SELECT parent_name, count(*) AS topic_count, count(*) FILTER (moved > 0) AS postponed_count,
       count(*) FILTER (moved < 0) AS advanced_count, median(moved) FILTER (moved > 0) AS median_delay_days
FROM (
    SELECT last(cluster_code ORDER BY polled_at) AS cluster_code,
           last(close_date ORDER BY polled_at) - first(close_date ORDER BY polled_at) AS moved
    FROM catalogues
    WHERE ccm2_id IS NOT NULL AND close_date IS NOT NULL
    GROUP BY ccm2_id)
LEFT JOIN call_clusters USING (cluster_code)
GROUP BY parent_name
