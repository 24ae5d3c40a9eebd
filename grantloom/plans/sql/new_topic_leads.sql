-- uses: new_topics, home_region, unique_projects
SELECT polled_at, ccm2_id, place::INTEGER AS place, cluster_code, organisation_id, project_count
FROM new_topics
JOIN (
    SELECT cluster_code, organisation_id, count(DISTINCT project_id) AS project_count,
           row_number() OVER (PARTITION BY cluster_code ORDER BY project_count DESC, organisation_id) AS place
    FROM home_region JOIN unique_projects USING (project_id)
    WHERE organisation_id IS NOT NULL
    GROUP BY cluster_code, organisation_id) USING (cluster_code)
WHERE place <= 5
