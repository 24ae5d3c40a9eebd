-- What the cluster classifier is given about each project.
-- uses: unique_projects
SELECT project_id, parent_name AS known_parent, project_id % 5 = 0 AS held_out
FROM unique_projects LEFT JOIN call_clusters USING (cluster_code)
