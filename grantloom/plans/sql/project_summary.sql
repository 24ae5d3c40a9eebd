-- uses: curated, home_region, unique_projects
WITH shown AS (
    SELECT programme, project_id, project_acronym FROM home_region
    QUALIFY row_id = min(row_id) OVER (PARTITION BY project_acronym)),
lists AS (
    SELECT project_acronym, list(country ORDER BY row_id) AS all_countries,
           list(country ORDER BY row_id) FILTER (country IN (SELECT country FROM home_region)) AS matched_countries
    FROM (SELECT project_acronym, country, min(row_id) AS row_id FROM curated GROUP BY ALL)
    GROUP BY project_acronym),
money AS (
    SELECT project_id, sum(greatest(ec_contribution, 0)) AS total_ec_contribution,
           sum(greatest(ec_contribution, 0)) FILTER (row_id IN (SELECT row_id FROM home_region))
               AS country_ec_contribution
    FROM curated
    GROUP BY project_id)
SELECT shown.*, title, ec_signature_date, start_date, end_date, funding_scheme AS type_of_action, sub_call,
       country_ec_contribution, total_ec_contribution, matched_countries, all_countries
FROM shown
LEFT JOIN unique_projects USING (project_id)
LEFT JOIN money USING (project_id)
LEFT JOIN lists USING (project_acronym)
