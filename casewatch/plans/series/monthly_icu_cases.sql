SELECT month, count(*) FILTER (icu = 'Sim') AS icu_cases
FROM held_cases WHERE month IS NOT NULL GROUP BY month
