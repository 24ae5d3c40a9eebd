WITH requests AS (SELECT DISTINCT request_id, if(len(tokens) > 0, tokens, ['NZ']) AS tokens FROM report_requests),
expanded AS (
    SELECT request_id, tokens, CASE
        WHEN token IN (SELECT set_name FROM country_sets)
            THEN (SELECT list(country) FROM country_sets WHERE set_name = token)
        WHEN upper(token) IN ('GB', 'UK') THEN ['UK']
        WHEN upper(token) IN (SELECT country FROM countries) THEN [upper(token)] END AS codes
    FROM (SELECT *, unnest(tokens) AS token FROM requests))
SELECT request_id, coalesce(list_aggregate(tokens, 'string_agg', '_'), '') AS selection,
       list_sort(list_distinct(flatten(list(codes)))) AS country_codes,
       (count(*) - count(codes))::INTEGER AS invalid_count, invalid_count = 0 AS valid
FROM expanded
GROUP BY request_id, tokens
