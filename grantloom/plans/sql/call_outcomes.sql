-- uses: current_catalogue, current_calls, unique_projects, curated
WITH grants AS (
    SELECT sub_call AS call_id, count(DISTINCT organisation_id) AS organisation_count,
           sum(greatest(ec_contribution, 0)) AS funding
    FROM curated JOIN unique_projects USING (project_id)
    GROUP BY sub_call)
SELECT call_id, (SELECT count(*) FROM current_catalogue t WHERE t.call_id = c.call_id) AS topic_count, close_date,
       (SELECT count(*) FROM unique_projects WHERE sub_call = c.call_id) AS project_count,
       coalesce(organisation_count, 0) AS organisation_count, coalesce(funding, 0) AS funding,
       (SELECT median(ec_signature_date - c.close_date) FROM unique_projects WHERE sub_call = c.call_id)
           AS median_days_to_grant
FROM current_calls c LEFT JOIN grants USING (call_id)
WHERE call_id IS NOT NULL
