WITH counts AS (
    SELECT region_code, month, count(*) AS cases, count(*) FILTER (outcome = 'Óbito') AS deaths
    FROM first_rows LEFT JOIN municipalities ON home_code = municipality_code
    WHERE month IS NOT NULL GROUP BY ALL
),
regions AS (
    SELECT region_code, sum(population)::BIGINT AS population FROM municipalities GROUP BY ALL
)
SELECT *,
    if(population > 0, cases / population * 100000, NULL) AS cases_per_100k,
    if(population > 0, deaths / population * 100000, NULL) AS deaths_per_100k
FROM counts LEFT JOIN regions USING (region_code)
