-- uses: resolve_countries, curated
SELECT request_id, country, requested_at, coalesce(projects, 0) AS total_projects,
       coalesce(funded, 0) AS total_funded, coalesce(funding, 0) AS total_funding
FROM (SELECT request_id, unnest(country_codes) AS country FROM resolve_countries WHERE valid)
JOIN (SELECT DISTINCT request_id, requested_at FROM report_requests) USING (request_id)
LEFT JOIN (
    SELECT country, count(DISTINCT project_id) AS projects, count(*) FILTER (ec_contribution > 0) AS funded,
           sum(ec_contribution) AS funding
    FROM curated
    GROUP BY country) USING (country)
