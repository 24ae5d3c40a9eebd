-- uses: home_region, country_names
SELECT s.programme, s.project_id, project_acronym, title, ec_signature_date, start_date, end_date, country,
       coalesce(country_name, '') AS country_name, pic, org_name, short_name, activity_type, sme,
       funding_scheme AS type_of_action, sub_call, partner_order, partner_role,
       ec_contribution, net_ec_contribution, total_cost, s.row_id, p.row_id AS project_row_id
FROM home_region s
LEFT JOIN projects p ON s.project_id = p.project_id
LEFT JOIN country_names USING (country)
