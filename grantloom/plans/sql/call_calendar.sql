-- uses: current_catalogue, current_calls
SELECT calendar_year,
       row_number() OVER (
           PARTITION BY calendar_year ORDER BY parent_name DESC NULLS FIRST, call_id DESC NULLS FIRST) - 1 AS position,
       current_calls.* EXCLUDE (polled_at, row_id)
FROM current_calls
JOIN (SELECT DISTINCT call_year AS calendar_year FROM current_catalogue)
  ON calendar_year = call_year OR calendar_year = year(close_date)
