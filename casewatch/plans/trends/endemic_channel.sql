WITH weekly AS (FROM state_weeks WHERE state IS NOT NULL),
period_ends AS (
    SELECT week AS open_week FROM (SELECT DISTINCT week FROM weekly)
    QUALIFY coalesce(lead(week) OVER (ORDER BY week) - week > 63, true)
),
filled AS (
    SELECT state, week, coalesce(cases, 0) AS cases
    FROM (
        SELECT state, unnest(range(min(week), open_week, INTERVAL 7 DAY))::DATE AS week
        FROM weekly ASOF JOIN period_ends ON week <= open_week GROUP BY state, open_week
    )
    LEFT JOIN weekly USING (state, week)
)
SELECT own.state, own.week, own.cases,
    quantile_cont(past.cases, 0.25) AS lower_quartile,
    quantile_cont(past.cases, 0.5) AS median,
    quantile_cont(past.cases, 0.75) AS upper_quartile,
    CASE WHEN own.cases > upper_quartile THEN 'epidemic' WHEN own.cases > median THEN 'alert'
        WHEN own.cases >= lower_quartile THEN 'expected' ELSE 'low' END AS zone
FROM filled AS own JOIN filled AS past
    ON own.state = past.state AND own.week - past.week BETWEEN 364 - 14 AND 5 * 364 + 14
    AND (own.week - past.week + 14) % 364 <= 28
GROUP BY 1, 2, 3 HAVING count(*) >= 5
