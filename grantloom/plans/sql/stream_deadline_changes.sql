-- uses: catalogues
SELECT ccm2_id, polled_at, lag(polled_at) OVER w AS previous_at,
       lag(close_date) OVER w AS old_close_date, close_date AS new_close_date,
       (close_date - lag(close_date) OVER w)::INTEGER AS moved_days,
       lag(status) OVER w AS old_status, status AS new_status
FROM catalogues
WHERE ccm2_id IS NOT NULL
WINDOW w AS (PARTITION BY ccm2_id ORDER BY polled_at)
QUALIFY previous_at IS NOT NULL AND (old_close_date IS DISTINCT FROM close_date OR old_status IS DISTINCT FROM status)
