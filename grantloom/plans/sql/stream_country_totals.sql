-- uses: curated
SELECT country, programme, count(*) AS row_count, count(DISTINCT project_id) AS project_count,
       count(*) FILTER (ec_contribution > 0) AS funded_count, coalesce(sum(ec_contribution), 0) AS funding
FROM curated
WHERE country IS NOT NULL
GROUP BY country, programme
