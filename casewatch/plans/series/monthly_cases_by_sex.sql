SELECT month,
    count(*) FILTER (sex = 'Masculino') AS male_cases,
    count(*) FILTER (sex = 'Feminino') AS female_cases
FROM held_cases WHERE month IS NOT NULL GROUP BY month
