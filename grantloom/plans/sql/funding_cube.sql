-- uses: curated
SELECT grouping(programme, country, activity_type)::INTEGER AS grouping_level, programme, country, activity_type,
       count(*) AS row_count, count(DISTINCT project_id) AS project_count,
       count(DISTINCT organisation_id) AS organisation_count,
       count(*) FILTER (ec_contribution > 0) AS funded_count, coalesce(sum(ec_contribution), 0) AS funding
FROM curated
GROUP BY CUBE (programme, country, activity_type)
HAVING count(*) > 0
