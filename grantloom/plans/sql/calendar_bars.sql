-- uses: call_calendar
SELECT calendar_year, position, call_id, cluster_code AS label, open_date, close_date,
       (close_date - open_date)::INTEGER AS open_days,
       timezone('UTC', open_date + to_hours(12 * open_days)) AS midpoint,
       coalesce(colour, 'skyblue') AS colour, s2_date
FROM call_calendar LEFT JOIN call_clusters USING (cluster_code)
