-- uses: participation_report, organisation_summary, country_summary, project_summary, home_region, unique_projects
SELECT * EXCLUDE (positive_total), positive_total - project_total AS acronym_gap,
       organisation_total = country_total
           AND organisation_total = participation_total - repeated_project_excess
           AND organisation_total = project_total + acronym_gap + negative_total AS balanced
FROM (SELECT
    (SELECT coalesce(sum(ec_contribution), 0) FROM participation_report) AS participation_total,
    (SELECT coalesce(sum(total_funding), 0) FROM organisation_summary) AS organisation_total,
    (SELECT coalesce(sum(total_funding), 0) FROM country_summary) AS country_total,
    (SELECT coalesce(sum(country_ec_contribution), 0) FROM project_summary) AS project_total,
    (SELECT coalesce(sum(ec_contribution), 0)
     FROM home_region JOIN (FROM projects ANTI JOIN unique_projects USING (row_id)) USING (project_id))
        AS repeated_project_excess,
    (SELECT coalesce(sum(ec_contribution), 0) FROM home_region WHERE ec_contribution < 0) AS negative_total,
    (SELECT coalesce(sum(ec_contribution), 0) FROM home_region WHERE ec_contribution > 0) AS positive_total)
