WITH daily AS (
    SELECT state, dt_sin_pri_date AS date, count(*) AS cases FROM first_rows
    WHERE state IS NOT NULL AND date <= notified_on GROUP BY ALL
),
serial_interval AS (
    SELECT days::INTEGER AS days, days * days * exp(-days / 1.5) AS density,
        density / sum(density) OVER () AS share
    FROM generate_series(1, 14) AS lags(days)
),
terms AS (
    FROM daily
    UNION ALL BY NAME
    SELECT state, date + days AS date, cases * share AS pressure FROM daily, serial_interval
),
weekly AS (
    SELECT state, date - dayofweek(date)::INTEGER AS week,
        coalesce(sum(cases), 0)::BIGINT AS cases, sum(pressure) AS pressure
    FROM terms WHERE date <= (SELECT max(date) FROM daily) GROUP BY ALL
)
SELECT state, week, cases, (cases + 1) / (pressure + 1) AS reproduction_number,
    reproduction_number * (1 - 1 / (9 * cases + 9) - 1.96 / sqrt(9 * cases + 9)) ** 3 AS lower,
    reproduction_number * (1 - 1 / (9 * cases + 9) + 1.96 / sqrt(9 * cases + 9)) ** 3 AS upper
FROM weekly WHERE pressure > 0
