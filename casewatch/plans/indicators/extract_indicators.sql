WITH counts AS (
    SELECT source_file, count(*) AS total,
        count(*) FILTER (outcome = 'Óbito') AS deaths,
        nullif(count(*) FILTER (hospital_number = 1), 0) AS in_hospital,
        count(*) FILTER (hospital_number = 1 AND icu = 'Sim') AS in_icu,
        count(*) FILTER (covid_vaccinated = 'Sim') AS vaccinated,
        avg(stay) FILTER (stay > 0) AS mean_icu_days
    FROM decoded GROUP BY ALL
)
SELECT source_file, total,
    deaths / total * 100 AS mortality_pct,
    in_icu / in_hospital * 100 AS icu_pct,
    vaccinated / total * 100 AS vaccination_pct,
    mean_icu_days,
    printf('%.2f%%', round_even(deaths * 10000 / total, 0) / 100) AS mortality_label,
    printf('%.2f%%', round_even(in_icu * 10000 / in_hospital, 0) / 100) AS icu_label,
    printf('%.2f%%', round_even(vaccinated * 10000 / total, 0) / 100) AS vaccination_label
FROM counts
