WITH weekly AS (
    SELECT home_code AS municipality_code, week, count(*) AS cases
    FROM first_rows WHERE home_code IS NOT NULL AND week IS NOT NULL GROUP BY ALL
),
baselines AS (
    SELECT own.*, coalesce(sum(past.cases), 0) AS total,
        8 * coalesce(sum(past.cases * past.cases), 0) - total * total AS scatter
    FROM weekly AS own LEFT JOIN weekly AS past
        ON own.municipality_code = past.municipality_code
        AND past.week BETWEEN own.week - 56 AND own.week - 7
    GROUP BY 1, 2, 3
)
SELECT municipality_code, week, cases, total / 8 AS baseline_mean, sqrt(scatter / 56) AS baseline_sd
FROM baselines
WHERE cases >= 5 AND week - 56 >= (SELECT min(week) FROM weekly) AND 8 * cases > total
    AND 7 * (8 * cases - total) * (8 * cases - total) > 72 * scatter
