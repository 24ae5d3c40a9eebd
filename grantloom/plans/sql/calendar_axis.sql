-- uses: call_calendar
SELECT calendar_year, month_start,
       (row_number() OVER (PARTITION BY calendar_year ORDER BY month_start) - 1)::INTEGER AS band_index,
       last_day(month_start) + 1 AS band_end, if(band_index % 2 = 0, 'whitesmoke', 'white') AS shade,
       month(month_start) = 1 AS year_divider, axis_start, axis_end
FROM (
    SELECT *, axis_start + unnest(generate_series(0, axis_end - axis_start))::INTEGER AS month_start
    FROM (SELECT calendar_year, min(open_date) AS axis_start, max(close_date) AS axis_end
          FROM call_calendar GROUP BY 1))
WHERE day(month_start) = 1
