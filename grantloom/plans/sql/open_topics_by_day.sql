-- uses: current_catalogue
WITH periods AS (
    SELECT parent_name, open_date, close_date
    FROM current_catalogue LEFT JOIN call_clusters USING (cluster_code)
    WHERE open_date <= close_date),
days AS (
    SELECT parent_name,
           min(open_date) + unnest(generate_series(0, max(close_date) - min(open_date)))::INTEGER AS calendar_day
    FROM periods
    GROUP BY parent_name)
SELECT days.*, count(*) FILTER (calendar_day BETWEEN open_date AND close_date) AS open_count,
       count(*) FILTER (calendar_day = open_date) AS opening_count,
       count(*) FILTER (calendar_day = close_date) AS closing_count
FROM days JOIN periods ON days.parent_name IS NOT DISTINCT FROM periods.parent_name
GROUP BY ALL
