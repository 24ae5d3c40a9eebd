SELECT organisation_id, arg_max(org_name, row_id) AS org_name, arg_max(short_name, row_id) AS short_name,
       arg_max(country, row_id) AS country, arg_max(activity_type, row_id) AS activity_type,
       arg_max(sme, row_id) AS sme, arg_min(org_name, row_id) AS first_name,
       arg_min(programme, row_id) AS first_programme, arg_max(programme, row_id) AS last_programme,
       count(*) AS row_count
FROM participations
WHERE organisation_id IS NOT NULL
GROUP BY organisation_id
