WITH cohorts AS (
    SELECT *, 'covid' AS vaccine, vacina_cov_number AS dose FROM first_rows
    WHERE classi_fin_number = 5
    UNION ALL
    SELECT *, 'flu', vacina_number FROM first_rows WHERE classi_fin_number = 1
),
strata AS (
    SELECT vaccine, year(notified_on) AS year, age_band, state,
        count(*) FILTER (dose = 1) AS n, count(*) FILTER (dose = 1 AND evolucao_number = 2) AS a,
        count(*) FILTER (dose = 2) AS m, count(*) FILTER (dose = 2 AND evolucao_number = 2) AS b
    FROM cohorts WHERE dose IN (1, 2) AND evolucao_number IN (1, 2) AND notified_on IS NOT NULL
    GROUP BY ALL
)
SELECT vaccine, year,
    sum(n)::BIGINT AS vaccinated, sum(a)::BIGINT AS vaccinated_deaths,
    sum(m)::BIGINT AS unvaccinated, sum(b)::BIGINT AS unvaccinated_deaths,
    sum(a) * sum(m) / nullif(sum(b) * sum(n), 0) AS crude_ratio,
    sum(a * m / (n + m)) / nullif(sum(b * n / (n + m)), 0) AS adjusted_ratio
FROM strata GROUP BY ALL
