-- uses: home_region, country_names, country_acronyms
SELECT country, coalesce(any_value(country_name), '') AS country_name,
       (SELECT list(project_acronym ORDER BY position) FROM country_acronyms a WHERE a.country = s.country)
           AS project_acronyms,
       count(DISTINCT project_id) FILTER (programme = 'FP7') AS fp7_projects,
       count(*) FILTER (programme = 'FP7' AND ec_contribution > 0) AS fp7_funded,
       coalesce(sum(ec_contribution) FILTER (programme = 'FP7'), 0) AS fp7_funding,
       count(DISTINCT project_id) FILTER (programme = 'H2020') AS h2020_projects,
       count(*) FILTER (programme = 'H2020' AND ec_contribution > 0) AS h2020_funded,
       coalesce(sum(ec_contribution) FILTER (programme = 'H2020'), 0) AS h2020_funding,
       count(DISTINCT project_id) FILTER (programme = 'HORIZON') AS heu_projects,
       count(*) FILTER (programme = 'HORIZON' AND ec_contribution > 0) AS heu_funded,
       coalesce(sum(ec_contribution) FILTER (programme = 'HORIZON'), 0) AS heu_funding,
       count(DISTINCT project_id) AS total_projects,
       count(*) FILTER (ec_contribution > 0) AS total_funded,
       coalesce(sum(ec_contribution), 0) AS total_funding
FROM home_region s LEFT JOIN country_names USING (country)
GROUP BY s.country
