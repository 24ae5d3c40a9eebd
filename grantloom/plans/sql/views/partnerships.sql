-- Both directions of every partnership, with the number of shared projects.
-- uses: memberships
SELECT a.organisation_id, b.organisation_id AS partner_id, count(*) AS shared_projects
FROM memberships a JOIN memberships b ON a.project_id = b.project_id AND a.organisation_id <> b.organisation_id
GROUP BY ALL
