SELECT month, count(*) AS cases,
    (count(*) / lag(count(*)) OVER (ORDER BY month) - 1) * 100 AS growth_pct
FROM held_cases WHERE month IS NOT NULL GROUP BY month
