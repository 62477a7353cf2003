WITH timed AS (
    SELECT state, week, (dt_digita_date - week) // 7 AS delay,
        (max(dt_digita_date) OVER () - week) // 7 AS age
    FROM first_rows WHERE dt_digita_date >= notified_on
),
factors AS (
    SELECT state, step, coalesce(
        count(*) FILTER (age > step AND delay <= step + 1)
            / nullif(count(*) FILTER (age > step AND delay <= step), 0),
        1) AS factor
    FROM (SELECT *, unnest(range(12)) AS step FROM timed) GROUP BY ALL
)
SELECT state, week, reported, reported * (
    SELECT product(factor) FROM factors
    WHERE factors.state IS NOT DISTINCT FROM recent.state AND step >= age
) AS estimated
FROM (SELECT state, week, age, count(*) AS reported FROM timed GROUP BY ALL) AS recent
WHERE age < 12
