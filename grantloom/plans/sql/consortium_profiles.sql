-- uses: curated
SELECT project_id, (SELECT count(*) FROM projects p WHERE p.project_id = ids.project_id) AS project_rows,
       count(DISTINCT organisation_id) AS organisation_count, count(DISTINCT country) AS country_count,
       count(DISTINCT organisation_id) FILTER (sme = 'true') AS sme_count,
       first(organisation_id ORDER BY row_id) FILTER (partner_role = 'coordinator') AS coordinator_id,
       first(country ORDER BY row_id) FILTER (partner_role = 'coordinator') AS coordinator_country,
       sum(greatest(ec_contribution, 0)) AS funding, sum(greatest(total_cost, 0)) AS cost,
       sum(greatest(ec_contribution, 0)) / nullif(sum(greatest(total_cost, 0)), 0) AS funding_rate
FROM (SELECT project_id FROM projects UNION SELECT project_id FROM participations) ids
LEFT JOIN curated USING (project_id)
WHERE project_id IS NOT NULL
GROUP BY ids.project_id
