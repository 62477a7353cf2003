UNPIVOT (
    SELECT count(*) AS all_cases,
        count(*) FILTER (sex = 'Feminino') AS women,
        count(*) FILTER (sex = 'Feminino' AND outcome = 'Óbito') AS women_deaths
    FROM stored_cases
)
ON all_cases, women, women_deaths INTO NAME question VALUE answer
