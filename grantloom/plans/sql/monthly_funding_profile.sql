-- uses: curated, unique_projects
SELECT country, month_start, count(DISTINCT project_id) AS active_projects,
       sum(greatest(ec_contribution, 0)::DOUBLE
           * (least(end_date, last_day(month_start)) - greatest(start_date, month_start) + 1)
           / (end_date - start_date + 1)) AS funding
FROM curated
JOIN (
    SELECT project_id, start_date, end_date,
           unnest(generate_series(date_trunc('month', start_date), end_date, INTERVAL 1 MONTH))::DATE AS month_start
    FROM unique_projects
    WHERE start_date <= end_date) USING (project_id)
WHERE country IS NOT NULL
GROUP BY country, month_start
