-- uses: unique_projects
SELECT country, year(ec_signature_date)::INTEGER AS first_year, count(*) AS newcomer_count,
       count(*) FILTER (sme = 'true') AS sme_count, count(*) FILTER (signing_days > 1) AS returned_count
FROM (
    SELECT country, sme, ec_signature_date,
           count(DISTINCT ec_signature_date) OVER (PARTITION BY organisation_id) AS signing_days
    FROM participations p JOIN unique_projects USING (project_id)
    WHERE organisation_id IS NOT NULL AND ec_signature_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY organisation_id ORDER BY ec_signature_date, p.row_id) = 1)
GROUP BY ALL
