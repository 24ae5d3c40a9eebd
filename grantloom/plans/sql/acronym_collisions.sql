-- uses: curated
SELECT project_acronym, count(DISTINCT project_id) AS project_count, count(DISTINCT programme) AS programme_count,
       shown_project_id,
       sum(greatest(ec_contribution, 0)) FILTER (project_id = shown_project_id) AS shown_funding,
       sum(greatest(ec_contribution, 0)) FILTER (project_id <> shown_project_id) AS hidden_funding
FROM (
    SELECT *, first_value(project_id) OVER (PARTITION BY project_acronym ORDER BY row_id) AS shown_project_id
    FROM curated
    WHERE project_acronym IS NOT NULL AND project_id IS NOT NULL)
GROUP BY project_acronym, shown_project_id
HAVING project_count > 1
