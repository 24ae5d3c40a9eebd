-- uses: curated, unique_projects
WITH marked AS (
    SELECT *, country IN (SELECT country FROM country_sets WHERE set_name = 'eu_members') AS selected FROM curated),
shown AS (
    SELECT programme, project_id, project_acronym FROM marked WHERE selected
    QUALIFY row_id = min(row_id) OVER (PARTITION BY project_id)),
lists AS (
    SELECT project_id, list(country ORDER BY row_id) AS all_countries,
           list(country ORDER BY row_id) FILTER (selected) AS matched_countries
    FROM (SELECT project_id, country, selected, min(row_id) AS row_id FROM marked GROUP BY ALL)
    GROUP BY project_id),
money AS (
    SELECT project_id, sum(greatest(ec_contribution, 0)) AS total_ec_contribution,
           sum(greatest(ec_contribution, 0)) FILTER (selected) AS country_ec_contribution
    FROM marked
    GROUP BY project_id)
SELECT shown.*, title, ec_signature_date, start_date, end_date, funding_scheme AS type_of_action, sub_call,
       country_ec_contribution, total_ec_contribution, matched_countries, all_countries
FROM shown
JOIN money USING (project_id)
JOIN lists USING (project_id)
LEFT JOIN unique_projects USING (project_id)
