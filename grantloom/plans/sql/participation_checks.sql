-- uses: curated, country_names
SELECT row_id, issue, source_id
FROM (
    SELECT row_id, 'missing_project_id' AS issue FROM participations WHERE project_id IS NULL
    UNION ALL
    SELECT row_id, 'unknown_project' FROM participations ANTI JOIN projects USING (project_id)
    WHERE project_id IS NOT NULL
    UNION ALL
    SELECT row_id, 'repeated_project' FROM participations
    WHERE project_id IN (SELECT project_id FROM projects GROUP BY project_id HAVING count(*) > 1)
    UNION ALL
    SELECT row_id, 'missing_organisation_id' FROM participations WHERE organisation_id IS NULL
    UNION ALL
    SELECT row_id, 'bad_country' FROM participations ANTI JOIN country_names USING (country)
    WHERE country IS DISTINCT FROM 'UK'
    UNION ALL
    SELECT row_id, 'bad_amount' FROM participations raw JOIN curated parsed USING (row_id)
    WHERE list_count([raw.ec_contribution, raw.net_ec_contribution, raw.total_cost])
        > list_count([parsed.ec_contribution, parsed.net_ec_contribution, parsed.total_cost])
    UNION ALL
    SELECT row_id, 'negative_amount' FROM curated WHERE ec_contribution < 0
    UNION ALL
    SELECT row_id, 'repeated_row' FROM participations
    WHERE row_id NOT IN (
        SELECT first_id FROM (SELECT * EXCLUDE (row_id), min(row_id) AS first_id FROM participations GROUP BY ALL)))
JOIN participations USING (row_id)
