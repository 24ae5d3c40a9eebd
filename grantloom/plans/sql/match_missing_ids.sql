-- DuckDB's levenshtein counts bytes, so it only narrows the pairs; the edit is then checked by characters.
-- uses: cleaned_names
WITH candidates AS (
    SELECT a.row_id, b.organisation_id, (a.name <> b.name)::INTEGER AS distance
    FROM (FROM cleaned_names WHERE organisation_id IS NULL) a
    JOIN (SELECT DISTINCT organisation_id, country, name FROM cleaned_names WHERE organisation_id IS NOT NULL) b
      ON a.country = b.country AND abs(length(a.name) - length(b.name)) <= 1
    WHERE CASE WHEN levenshtein(a.name, b.name) <= 4 THEN list_bool_or([
        left(a.name, i) = left(b.name, i)
            AND list_has_any([substr(a.name, i + 1), substr(a.name, i + 2)],
                             [substr(b.name, i + 1), substr(b.name, i + 2)])
        FOR i IN generate_series(0, length(a.name))]) END
    QUALIFY distance = min(distance) OVER (PARTITION BY a.row_id))
SELECT row_id, min(c.organisation_id) AS matched_id, min(distance) AS distance,
       count(DISTINCT c.organisation_id) AS candidate_count
FROM participations p LEFT JOIN candidates c USING (row_id)
WHERE p.organisation_id IS NULL
GROUP BY row_id
