-- uses: pillar_listings
SELECT row_id, issue, polled_at, ccm2_id
FROM (
    SELECT row_id, l.polled_at, l.ccm2_id, unnest([
        if(l.ccm2_id IS NULL, 'missing_id', NULL),
        if(l.ccm2_id IS NOT NULL AND row_id > min(row_id) OVER (PARTITION BY l.polled_at, l.ccm2_id),
           'repeated_id', NULL),
        if(programme_division[2].abbreviation IS NULL, 'one_division', NULL),
        if(coalesce(len(topic_actions), 0) = 0, 'no_action', NULL),
        if(len(topic_actions) > 1, 'several_actions', NULL),
        if(close_date IS NULL, 'no_deadline', NULL),
        if(close_date < open_date, 'closes_before_opening', NULL),
        if(call_year IS NULL, 'no_year', NULL),
        if(cluster_name IS NULL, 'unknown_cluster', NULL)]) AS issue
    FROM pillar_listings l JOIN feed_topics USING (row_id))
WHERE issue IS NOT NULL
