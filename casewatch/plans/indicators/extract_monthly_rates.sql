SELECT source_file, month, count(*) AS cases,
    (count(*) / lag(count(*)) OVER (PARTITION BY source_file ORDER BY month) - 1) * 100
        AS growth_pct,
    count(*) FILTER (outcome = 'Óbito') / count(*) * 100 AS mortality_pct
FROM decoded WHERE month IS NOT NULL GROUP BY source_file, month
