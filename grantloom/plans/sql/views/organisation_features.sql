-- The features by which organisations are segmented.
-- uses: curated
SELECT organisation_id, ln(1 + count(DISTINCT project_id)) AS log_projects,
       ln(1 + sum(greatest(ec_contribution, 0))) AS log_funding,
       count(*) FILTER (partner_role = 'coordinator') / count(*) AS coordinator_share,
       count(*) FILTER (programme = 'HORIZON') / count(*) AS recent_share
FROM curated
WHERE organisation_id IS NOT NULL
GROUP BY organisation_id
