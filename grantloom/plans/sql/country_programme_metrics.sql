-- uses: curated
SELECT p.country, programme, coalesce(any_value(country_name), '') AS country_name,
       count(DISTINCT project_id) AS project_count, count(*) FILTER (ec_contribution > 0) AS funded_count,
       coalesce(sum(ec_contribution), 0) AS funding, sum(greatest(ec_contribution, 0)) AS positive_funding
FROM curated p LEFT JOIN countries c ON c.country = upper(if(p.country = 'UK', 'GB', p.country))
GROUP BY p.country, programme
