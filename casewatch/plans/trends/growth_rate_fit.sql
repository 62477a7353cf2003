WITH calendar AS (
    SELECT state, unnest(generate_series(month, last_day(month), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT state, month FROM held_cases)
),
points AS (
    SELECT state, date, day(date) AS x, coalesce(max(cases), 0) AS n, ln(1 + n) AS y
    FROM (FROM calendar UNION ALL BY NAME FROM state_days)
    WHERE date BETWEEN (SELECT min(date) FROM state_days) AND (SELECT max(date) FROM state_days)
    GROUP BY state, date
)
SELECT state, date_trunc('month', date)::DATE AS month, count(*) AS days, sum(n)::BIGINT AS cases,
    if(days > 1, exp(regr_slope(y, x)), NULL) AS daily_factor,
    if(days > 1, exp(regr_intercept(y, x) + regr_slope(y, x) * max(x)), NULL) AS end_level
FROM points GROUP BY state, month
