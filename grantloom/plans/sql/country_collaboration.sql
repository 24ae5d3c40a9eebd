-- uses: curated
WITH stakes AS (
    SELECT project_id, country, sum(greatest(ec_contribution, 0)) AS funding,
           count(*) OVER (PARTITION BY country) AS projects
    FROM curated
    WHERE project_id IS NOT NULL
    GROUP BY project_id, country)
SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared_projects,
       sum(a.funding) AS funding_a, sum(b.funding) AS funding_b,
       count(*) / (a.projects + b.projects - count(*)) AS overlap
FROM stakes a JOIN stakes b ON a.project_id = b.project_id AND a.country < b.country
GROUP BY a.country, b.country, a.projects, b.projects
