-- uses: current_catalogue
SELECT *, '=HYPERLINK("' || url || '", "' || entity_id || '")' AS formula
FROM (
    SELECT 'organisation' AS kind, coalesce(organisation_id, -1)::VARCHAR AS entity_id,
           'https://portal.example/org-details/' || entity_id AS url
    FROM participations
    UNION
    SELECT 'project', project_id::VARCHAR, 'https://results.example/project/id/' || project_id FROM participations
    UNION
    SELECT 'topic', topic_id, 'https://portal.example/topic-details/' || lower(topic_id) FROM current_catalogue)
WHERE entity_id IS NOT NULL
