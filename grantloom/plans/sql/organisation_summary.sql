-- uses: home_region, country_names
SELECT pic, org_name, short_name, country, coalesce(country_name, '') AS country_name, activity_type, sme,
       figures.* EXCLUDE (row_id)
FROM (
    SELECT min(row_id) AS row_id, count(DISTINCT project_id) AS project_count,
           string_agg(DISTINCT programme, ', ' ORDER BY programme) AS programmes,
           coalesce(sum(ec_contribution), 0) AS total_funding,
           count(DISTINCT project_id) FILTER (programme = 'FP7') AS fp7_projects,
           count(*) FILTER (programme = 'FP7' AND ec_contribution > 0) AS fp7_funded,
           coalesce(sum(ec_contribution) FILTER (programme = 'FP7'), 0) AS fp7_funding,
           count(DISTINCT project_id) FILTER (programme = 'H2020') AS h2020_projects,
           count(*) FILTER (programme = 'H2020' AND ec_contribution > 0) AS h2020_funded,
           coalesce(sum(ec_contribution) FILTER (programme = 'H2020'), 0) AS h2020_funding,
           count(DISTINCT project_id) FILTER (programme = 'HORIZON') AS heu_projects,
           count(*) FILTER (programme = 'HORIZON' AND ec_contribution > 0) AS heu_funded,
           coalesce(sum(ec_contribution) FILTER (programme = 'HORIZON'), 0) AS heu_funding
    FROM home_region
    GROUP BY pic) figures
JOIN home_region USING (row_id)
LEFT JOIN country_names USING (country)
