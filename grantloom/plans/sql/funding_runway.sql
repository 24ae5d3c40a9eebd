-- uses: home_region, unique_projects
SELECT organisation_id, count(DISTINCT project_id) AS project_count,
       min(end_date) AS next_end_date, max(end_date) AS last_end_date,
       sum(greatest(ec_contribution, 0)::DOUBLE
           * least(1, (end_date - DATE '2025-08-31') / (end_date - start_date + 1))) AS funding_left
FROM home_region JOIN unique_projects USING (project_id)
WHERE organisation_id IS NOT NULL AND start_date <= end_date AND end_date >= DATE '2025-09-01'
GROUP BY organisation_id
