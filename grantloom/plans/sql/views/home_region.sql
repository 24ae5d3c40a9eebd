-- The participations of the selected countries.
-- uses: curated, home_codes
SELECT *, coalesce(organisation_id, -1) AS pic FROM curated WHERE country IN (SELECT country FROM home_codes)
