WITH tested AS (
    SELECT 'covid' AS vaccine, month, age_band, vacina_cov_number AS dose,
        classi_fin_number = 5 AS ill
    FROM first_rows WHERE classi_fin_number IN (2, 3, 5)
    UNION ALL
    SELECT 'flu', month, age_band, vacina_number, classi_fin_number = 1
    FROM first_rows WHERE classi_fin_number IN (1, 2, 3)
),
strata AS (
    SELECT vaccine, month, age_band, count(*) AS n,
        count(*) FILTER (ill AND dose = 1) AS a, count(*) FILTER (ill AND dose = 2) AS b,
        count(*) FILTER (NOT ill AND dose = 1) AS c, count(*) FILTER (NOT ill AND dose = 2) AS d
    FROM tested WHERE dose IN (1, 2) AND month IS NOT NULL GROUP BY ALL
),
years AS (
    SELECT vaccine, year(month) AS year,
        sum(a)::BIGINT AS vaccinated_cases, sum(b)::BIGINT AS unvaccinated_cases,
        sum(c)::BIGINT AS vaccinated_controls, sum(d)::BIGINT AS unvaccinated_controls,
        sum(a * d / n) AS r, nullif(sum(b * c / n), 0) AS s,
        CASE WHEN r > 0 THEN sqrt(
            sum((a + d) * a * d / (n * n)) / (2 * r * r)
            + sum(((a + d) * b * c + (b + c) * a * d) / (n * n)) / (2 * r * s)
            + sum((b + c) * b * c / (n * n)) / (2 * s * s)
        ) END AS spread
    FROM strata GROUP BY 1, 2
)
SELECT * EXCLUDE (r, s, spread), 100 * (1 - r / s) AS effectiveness_pct,
    100 * (1 - r / s * exp(1.96 * spread)) AS lower_pct,
    100 * (1 - r / s * exp(-1.96 * spread)) AS upper_pct
FROM years
