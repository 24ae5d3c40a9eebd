-- uses: catalogues, polls
WITH cells AS (
    FROM (SELECT polled_at, ccm2_id, topic_id AS label, COLUMNS(* EXCLUDE (polled_at, row_id, ccm2_id))::VARCHAR
          FROM catalogues)
    UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (polled_at, ccm2_id, label))))),
later AS (SELECT cells.* FROM cells JOIN polls USING (polled_at) WHERE previous_at IS NOT NULL),
earlier AS (
    SELECT cells.* REPLACE (next_at AS polled_at) FROM cells JOIN polls USING (polled_at) WHERE next_at IS NOT NULL)
SELECT coalesce(b.polled_at, a.polled_at) AS polled_at, coalesce(b.ccm2_id, a.ccm2_id) AS ccm2_id,
       CASE WHEN count(a.name) = 0 THEN 'added' WHEN count(b.name) = 0 THEN 'removed' ELSE 'edited' END AS change_type,
       if(change_type = 'edited', list(b.name ORDER BY b.name), []) AS changed_columns,
       if(change_type = 'removed', min(a.label), min(b.label)) AS topic_id
FROM earlier a
FULL JOIN later b ON a.polled_at = b.polled_at AND a.ccm2_id IS NOT DISTINCT FROM b.ccm2_id AND a.name = b.name
WHERE a.name IS NULL OR b.name IS NULL OR a.cell IS DISTINCT FROM b.cell
GROUP BY 1, 2
