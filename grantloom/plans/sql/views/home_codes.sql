-- New Zealand, the United Kingdom and the Pacific states.
SELECT country FROM country_sets WHERE set_name = 'pacific' UNION VALUES ('NZ'), ('UK')
