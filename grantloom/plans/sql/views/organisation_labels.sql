-- What the activity-type classifier is given about each organisation.
SELECT organisation_id, arg_min(org_name, row_id) AS org_name, arg_min(activity_type, row_id) AS known_type,
       organisation_id % 5 = 0 AS held_out
FROM participations
WHERE organisation_id IS NOT NULL
GROUP BY organisation_id
