-- The distinct pairs of organisation and project.
SELECT DISTINCT organisation_id, project_id
FROM participations
WHERE organisation_id IS NOT NULL AND project_id IS NOT NULL
