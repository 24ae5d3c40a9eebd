WITH organisations AS (
    SELECT first(country ORDER BY row_id) AS country, list(DISTINCT programme) AS joined
    FROM participations
    WHERE organisation_id IS NOT NULL
    GROUP BY organisation_id),
flags AS (
    SELECT country, programme, list_contains(joined, programme) AS active,
           list_has_any(joined, just_before) AS was_just_before, list_has_any(joined, earlier) AS was_earlier
    FROM organisations,
         (VALUES ('FP7', [], []), ('H2020', ['FP7'], ['FP7']), ('HORIZON', ['H2020'], ['FP7', 'H2020']))
             steps(programme, just_before, earlier))
SELECT country, programme, count(*) FILTER (active) AS active_count,
       count(*) FILTER (active AND was_just_before) AS stayed_count,
       count(*) FILTER (active AND NOT was_earlier) AS new_count,
       count(*) FILTER (active AND was_earlier AND NOT was_just_before) AS returned_count,
       count(*) FILTER (was_just_before AND NOT active) AS left_count
FROM flags
GROUP BY country, programme
