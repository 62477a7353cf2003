WITH steps AS (
    SELECT classification, elapsed AS day,
        (sum(count(*)) OVER (PARTITION BY classification ORDER BY elapsed DESC))::BIGINT AS at_risk,
        count(*) FILTER (outcome = 'Óbito') AS deaths
    FROM (SELECT *, dt_evoluca_date - dt_sin_pri_date AS elapsed FROM first_rows)
    WHERE elapsed >= 0 AND evolucao_number IN (1, 2, 3) GROUP BY classification, elapsed
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY classification ORDER BY day) AS survival
FROM steps WHERE deaths > 0
