-- The first listing of each project, with the cluster of its call.
SELECT *, regexp_replace(sub_call, '-[0-9]{4}.*', '', 's') AS cluster_code
FROM projects
WHERE project_id IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY project_id)
