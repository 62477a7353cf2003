SELECT grouping(state, year, classification, sex) AS level, state, year, classification, sex,
    count(*) AS total, count(*) FILTER (outcome = 'Óbito') AS deaths,
    deaths / total * 100 AS mortality_pct,
    count(*) FILTER (icu = 'Sim') / total * 100 AS icu_pct,
    count(*) FILTER (covid_vaccinated = 'Sim') / total * 100 AS vaccination_pct
FROM (SELECT *, year(notified_on) AS year FROM stored_cases)
GROUP BY CUBE (state, year, classification, sex) HAVING count(*) > 0
