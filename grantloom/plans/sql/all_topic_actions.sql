SELECT row_id, action_index::INTEGER AS action_index, polled_at, ccm2_id,
       topic_actions[action_index + 1].abbreviation AS action_type,
       programme_division[1].abbreviation AS division0_code, programme_division[1].description AS division0_name,
       programme_division[2].abbreviation AS division1_code, programme_division[2].description AS division1_name
FROM (SELECT *, unnest(if(len(topic_actions) > 0, range(len(topic_actions)), [NULL])) AS action_index FROM feed_topics)
