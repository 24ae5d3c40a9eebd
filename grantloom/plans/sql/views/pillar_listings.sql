-- Every listing of the thematic pillar, with the catalogue's values.
SELECT polled_at, row_id, ccm2_id,
       TRY_CAST(regexp_extract(call_identifier, '[0-9]{4}') AS INTEGER) AS call_year,
       cluster_code, cluster_name,
       CASE WHEN programme_division[2].abbreviation IS NULL
              OR length(programme_division[1].abbreviation) > length(programme_division[2].abbreviation)
            THEN programme_division[1].description ELSE programme_division[2].description END AS destination,
       substr(call_identifier, length(cluster_code) + 7) AS dest_code,
       epoch_ms(publication_ms)::DATE AS pub_date, epoch_ms(planned_opening_ms)::DATE AS open_date,
       epoch_ms(deadlines_ms[1])::DATE AS close_date, epoch_ms(deadlines_ms[2])::DATE AS s2_date,
       status.abbreviation AS status, submission_procedure.abbreviation AS process,
       topic_actions[1].abbreviation AS action_type,
       call_identifier AS call_id, call_title, topic_identifier AS topic_id, title AS topic_title
FROM (SELECT *, regexp_replace(call_identifier, '-[0-9]{4}.*', '', 's') AS cluster_code FROM feed_topics)
LEFT JOIN call_clusters USING (cluster_code)
WHERE programme_division[1].abbreviation LIKE '%HORIZON_2%'
