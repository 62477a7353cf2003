WITH weekly AS (FROM state_weeks WHERE state IS NOT NULL),
high AS (
    FROM weekly QUALIFY 2 * cases * (SELECT (max(week) - min(week)) // 7 + 1 FROM weekly)
        > 3 * sum(cases) OVER (PARTITION BY state)
)
SELECT state, min(week) AS start_week, max(week) AS end_week, sum(cases)::BIGINT AS cases,
    sum(deaths)::BIGINT AS deaths, first(week ORDER BY cases DESC, week) AS peak_week,
    max(cases) AS peak_cases
FROM (
    SELECT *, week - (7 * row_number() OVER (PARTITION BY state ORDER BY week))::INTEGER AS run
    FROM high
)
GROUP BY state, run HAVING count(*) >= 3
