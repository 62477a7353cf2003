SELECT month, count(*) AS cases, count(*) FILTER (outcome = 'Óbito') AS deaths,
    deaths / cases * 100 AS mortality_pct
FROM held_cases WHERE month IS NOT NULL GROUP BY month
