WITH calendar AS (
    SELECT state, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM state_days GROUP BY state
),
filled AS (
    SELECT state, date, coalesce(max(cases), 0) AS cases
    FROM (FROM calendar UNION ALL BY NAME FROM state_days) GROUP BY ALL
)
SELECT *,
    CASE WHEN row_number() OVER w > 6 THEN avg(cases) OVER (w ROWS 6 PRECEDING) END AS mean_7d,
    (sum(cases) OVER w)::BIGINT AS cumulative_cases
FROM filled WINDOW w AS (PARTITION BY state ORDER BY date)
