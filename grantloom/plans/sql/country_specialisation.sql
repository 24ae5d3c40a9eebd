-- uses: curated, unique_projects
SELECT *, funding / sum(funding) OVER (PARTITION BY country) AS country_share,
       country_share / (sum(funding) OVER (PARTITION BY parent_name) / sum(funding) OVER ()) AS specialisation
FROM (
    SELECT country, parent_name, count(DISTINCT project_id) AS project_count, sum(ec_contribution) AS funding
    FROM curated JOIN unique_projects USING (project_id) JOIN call_clusters USING (cluster_code)
    WHERE country IS NOT NULL AND ec_contribution > 0
    GROUP BY ALL)
