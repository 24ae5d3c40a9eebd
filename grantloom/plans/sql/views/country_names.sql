-- Countries under the codes that the exports use.
SELECT if(country = 'GB', 'UK', country) AS country, country_name FROM countries
