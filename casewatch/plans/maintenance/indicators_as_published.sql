WITH known AS (
    SELECT DISTINCT ON (moment, case_id) moment, outcome, icu, covid_vaccinated
    FROM (SELECT DISTINCT published_at AS moment FROM decoded WHERE case_id IS NOT NULL)
    JOIN decoded ON published_at <= moment AND case_id IS NOT NULL
    ORDER BY moment, case_id, published_at DESC, source_file DESC, source_row DESC
)
SELECT moment AS published_at, count(*) AS total, count(*) FILTER (outcome = 'Óbito') AS deaths,
    deaths / total * 100 AS mortality_pct,
    count(*) FILTER (icu = 'Sim') / total * 100 AS icu_pct,
    count(*) FILTER (covid_vaccinated = 'Sim') / total * 100 AS vaccination_pct
FROM known GROUP BY moment
