SELECT care_code AS municipality_code, count(*) AS cases,
    count(*) FILTER (outcome = 'Óbito') AS deaths, sum(rate) AS expected_deaths,
    deaths / nullif(expected_deaths, 0) AS mortality_ratio
FROM (
    SELECT care_code, outcome,
        avg(if(outcome = 'Óbito', 1, 0)) OVER (PARTITION BY age_band, sex, classification) AS rate
    FROM first_rows
)
GROUP BY care_code
