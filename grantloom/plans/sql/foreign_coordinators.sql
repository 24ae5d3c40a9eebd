-- uses: home_region, home_codes
SELECT lead.organisation_id AS coordinator_id, first(lead.org_name ORDER BY lead.row_id) AS org_name,
       first(lead.country ORDER BY lead.row_id) AS country, count(DISTINCT project_id) AS project_count,
       count(DISTINCT partner.organisation_id) AS partner_count, sum(greatest(partner.ec_contribution, 0)) AS funding
FROM (
    FROM participations WHERE partner_role = 'coordinator'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY project_id)) lead
JOIN home_region partner USING (project_id)
WHERE lead.organisation_id IS NOT NULL AND lead.country NOT IN (FROM home_codes)
GROUP BY lead.organisation_id
