-- uses: curated, home_region, home_codes
SELECT organisation_id, first(org_name ORDER BY row_id) AS org_name, first(country ORDER BY row_id) AS country,
       count(DISTINCT project_id) AS project_count,
       count(DISTINCT project_id) FILTER (partner_role = 'coordinator') AS coordinated_count,
       coalesce(sum(greatest(ec_contribution, 0)), 0) AS funding
FROM curated
WHERE project_id IN (SELECT project_id FROM home_region)
  AND organisation_id IS NOT NULL AND country NOT IN (FROM home_codes)
GROUP BY organisation_id
