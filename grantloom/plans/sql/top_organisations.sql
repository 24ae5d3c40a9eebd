-- uses: curated
SELECT country, programme,
       (row_number() OVER (PARTITION BY country, programme ORDER BY funding DESC, organisation_id))::INTEGER AS place,
       organisation_id, org_name, project_count, funding,
       funding::DOUBLE / nullif(greatest(sum(funding) OVER (PARTITION BY country, programme), 0), 0) AS funding_share
FROM (
    SELECT country, programme, organisation_id, first(org_name ORDER BY row_id) AS org_name,
           count(DISTINCT project_id) AS project_count, coalesce(sum(ec_contribution), 0) AS funding
    FROM curated
    WHERE country IS NOT NULL AND organisation_id IS NOT NULL
    GROUP BY ALL)
QUALIFY place <= 10
