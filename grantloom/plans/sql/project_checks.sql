WITH leads AS (FROM participations WHERE partner_role = 'coordinator'),
identified AS (FROM projects WHERE project_id IS NOT NULL)
SELECT row_id, issue, source_id, project_id
FROM (
    SELECT row_id, 'missing_id' AS issue FROM projects WHERE project_id IS NULL
    UNION ALL
    SELECT row_id, 'repeated_id' FROM identified QUALIFY row_id > min(row_id) OVER (PARTITION BY project_id)
    UNION ALL
    SELECT row_id, 'missing_date' FROM projects WHERE list_count([ec_signature_date, start_date, end_date]) < 3
    UNION ALL
    SELECT row_id, 'ends_before_start' FROM projects WHERE end_date < start_date
    UNION ALL
    SELECT row_id, 'no_participations' FROM identified ANTI JOIN participations USING (project_id)
    UNION ALL
    SELECT row_id, 'no_coordinator'
    FROM identified SEMI JOIN participations USING (project_id) ANTI JOIN leads USING (project_id)
    UNION ALL
    SELECT row_id, 'several_coordinators' FROM projects
    WHERE project_id IN (SELECT project_id FROM leads GROUP BY project_id HAVING count(DISTINCT organisation_id) > 1))
JOIN projects USING (row_id)
