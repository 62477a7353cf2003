SELECT notified_on, state, count(*) AS cases,
    count(*) FILTER (outcome = 'Óbito') AS deaths,
    count(*) FILTER (icu = 'Sim') AS icu_cases,
    count(*) FILTER (covid_vaccinated = 'Sim') AS vaccinated_cases,
    count(*) FILTER (inserted) AS added
FROM appended_cases GROUP BY ALL
