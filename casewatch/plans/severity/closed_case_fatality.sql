WITH counts AS (
    SELECT state, month, count(*) AS cases,
        count(*) FILTER (outcome IN ('Cura', 'Óbito', 'Óbito por outras causas')) AS closed_cases,
        count(*) FILTER (outcome = 'Óbito') AS deaths,
        deaths / nullif(closed_cases, 0) AS p,
        1.96 * 1.96 / nullif(closed_cases, 0) AS k
    FROM held_cases WHERE month IS NOT NULL GROUP BY state, month
)
SELECT * EXCLUDE (p, k), 100 * p AS fatality_pct,
    100 * (p + k / 2 - sqrt(k * p * (1 - p) + k * k / 4)) / (1 + k) AS lower_pct,
    100 * (p + k / 2 + sqrt(k * p * (1 - p) + k * k / 4)) / (1 + k) AS upper_pct
FROM counts
