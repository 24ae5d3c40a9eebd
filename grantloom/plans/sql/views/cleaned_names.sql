-- Participations with their names in lower case and single-spaced.
SELECT row_id, organisation_id, country,
       nullif(trim(regexp_replace(lower(org_name), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS name
FROM participations
