-- uses: curated, unique_projects
SELECT listed.programme, funding_scheme, count(*) AS project_count,
       coalesce(sum(participation_count), 0)::BIGINT AS participation_count, coalesce(sum(funding), 0) AS funding,
       coalesce(max(funding), 0) AS largest_project_funding
FROM unique_projects listed
LEFT JOIN (
    SELECT project_id, count(*) AS participation_count, coalesce(sum(ec_contribution), 0) AS funding
    FROM curated GROUP BY project_id) USING (project_id)
GROUP BY ALL
