-- uses: current_calls
WITH periods AS (
    SELECT call_id, parent_name, open_date, close_date FROM current_calls
    WHERE call_id IS NOT NULL AND open_date <= close_date)
SELECT a.*,
       count(*) FILTER (a.call_id <> b.call_id AND b.open_date <= a.close_date AND a.open_date <= b.close_date)
           AS overlap_count,
       count(*) FILTER (a.call_id <> b.call_id AND abs(a.close_date - b.close_date) <= 7) AS clash_count
FROM periods a JOIN periods b ON a.parent_name = b.parent_name
GROUP BY ALL
