-- The first topic of each call in the newest poll, with its parent cluster.
-- uses: current_catalogue
SELECT current_catalogue.*, parent_name
FROM current_catalogue LEFT JOIN call_clusters USING (cluster_code)
QUALIFY row_id = min(row_id) OVER (PARTITION BY call_id)
