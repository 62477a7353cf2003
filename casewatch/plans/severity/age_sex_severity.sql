SELECT year(notified_on) AS year, age_band, sex, count(*) AS cases,
    count(*) FILTER (outcome = 'Óbito') AS deaths,
    count(*) FILTER (hospital_number = 1) AS hospitalised,
    count(*) FILTER (hospital_number = 1 AND icu = 'Sim') AS hospitalised_icu,
    deaths / cases * 100 AS mortality_pct,
    hospitalised_icu / nullif(hospitalised, 0) * 100 AS icu_pct
FROM first_rows GROUP BY 1, 2, 3
