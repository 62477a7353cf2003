SELECT month,
    count(*) FILTER (covid_vaccinated = 'Sim') AS covid_vaccinated_cases,
    count(*) FILTER (flu_vaccinated = 'Sim') AS flu_vaccinated_cases
FROM held_cases WHERE month IS NOT NULL GROUP BY month
