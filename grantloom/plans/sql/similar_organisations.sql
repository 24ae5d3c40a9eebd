-- uses: memberships, partnerships
WITH portfolios AS (SELECT organisation_id AS id, count(*) AS projects FROM memberships GROUP BY 1 HAVING projects >= 3)
SELECT a.id AS organisation_a, b.id AS organisation_b, shared_projects,
       shared_projects / (a.projects + b.projects - shared_projects) AS similarity
FROM partnerships JOIN portfolios a ON a.id = organisation_id JOIN portfolios b ON b.id = partner_id
WHERE a.id < b.id AND similarity >= 0.5
