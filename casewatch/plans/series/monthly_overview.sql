SELECT month, count(*) AS cases,
    count(*) FILTER (outcome = 'Óbito') AS deaths,
    count(*) FILTER (icu = 'Sim') AS icu_cases,
    count(*) FILTER (covid_vaccinated = 'Sim') AS covid_vaccinated_cases,
    count(*) FILTER (flu_vaccinated = 'Sim') AS flu_vaccinated_cases,
    count(*) FILTER (sex = 'Masculino') AS male_cases,
    count(*) FILTER (sex = 'Feminino') AS female_cases,
    (count(*) / lag(count(*)) OVER (ORDER BY month) - 1) * 100 AS growth_pct
FROM held_cases WHERE month IS NOT NULL GROUP BY month
