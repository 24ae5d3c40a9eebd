SELECT country, row_number() OVER (PARTITION BY country ORDER BY min(row_id)) - 1 AS position,
       project_acronym, min(row_id) AS first_row_id
FROM participations
WHERE country IS NOT NULL
GROUP BY country, project_acronym
