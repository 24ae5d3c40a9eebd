-- uses: curated
SELECT country, n AS organisation_count, sum(received) AS funding,
       max(received) FILTER (place = ceil(n / 2)) AS median_funding,
       sum(received) FILTER (place > n - ceil(n / 10)) / sum(received) AS top_tenth_share,
       2 * sum(received * place) / (n * sum(received)) - (n + 1) / n AS gini
FROM (
    SELECT country, sum(ec_contribution) AS received, count(*) OVER (PARTITION BY country) AS n,
           row_number() OVER (PARTITION BY country ORDER BY sum(ec_contribution)) AS place
    FROM curated
    WHERE country IS NOT NULL AND organisation_id IS NOT NULL AND ec_contribution > 0
    GROUP BY country, organisation_id)
GROUP BY country, n
