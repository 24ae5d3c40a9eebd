-- uses: resolve_countries, curated
SELECT request_id, count(row_id) AS row_count, count(DISTINCT project_id) AS project_count,
       count(DISTINCT organisation_id) AS organisation_count, coalesce(sum(ec_contribution), 0) AS funding
FROM (SELECT request_id, unnest(country_codes) AS country FROM resolve_countries WHERE valid)
LEFT JOIN curated USING (country)
GROUP BY request_id
