-- uses: partnerships
SELECT organisation_id,
       (row_number() OVER (PARTITION BY organisation_id ORDER BY shared_projects DESC, partner_id))::INTEGER AS place,
       partner_id, shared_projects, count(*) OVER (PARTITION BY organisation_id) AS partner_count
FROM partnerships
QUALIFY place <= 5
