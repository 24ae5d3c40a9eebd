-- uses: current_catalogue
SELECT ccm2_id, stage, deadline, (deadline - today)::INTEGER AS days_left,
       coalesce(open_date <= today, false) AS already_open, status, cluster_name, call_id, topic_id, topic_title
FROM (
    SELECT *, make_timestamp(epoch_us(polled_at))::DATE AS today,
           unnest([1, 2]) AS stage, unnest([close_date, s2_date]) AS deadline
    FROM current_catalogue)
WHERE deadline BETWEEN today AND today + 90
