-- uses: curated, unique_projects
WITH yearly AS (
    SELECT country, year(ec_signature_date) AS signature_year,
           count(DISTINCT project_id) AS project_count, sum(ec_contribution) AS funding
    FROM curated JOIN unique_projects USING (project_id)
    WHERE country IS NOT NULL AND ec_signature_date IS NOT NULL
    GROUP BY ALL),
years AS (
    SELECT country, unnest(generate_series(min(signature_year), max(signature_year))) AS signature_year
    FROM yearly
    GROUP BY country),
filled AS (
    SELECT country, signature_year::INTEGER AS signature_year,
           coalesce(project_count, 0) AS project_count, coalesce(funding, 0) AS funding
    FROM years LEFT JOIN yearly USING (country, signature_year))
SELECT *, funding - lag(funding) OVER w AS funding_change, sum(funding) OVER w AS cumulative_funding,
       (rank() OVER (PARTITION BY signature_year ORDER BY funding DESC))::INTEGER AS year_rank
FROM filled
WINDOW w AS (PARTITION BY country ORDER BY signature_year)
