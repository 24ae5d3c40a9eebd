-- uses: current_catalogue
SELECT * EXCLUDE (polled_at, row_id) FROM current_catalogue
