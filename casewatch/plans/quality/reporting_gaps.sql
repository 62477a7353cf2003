WITH dated AS (
    SELECT care_code, notified_on FROM first_rows
    WHERE care_code IS NOT NULL AND notified_on IS NOT NULL
        AND (published_at IS NULL OR notified_on <= published_at)
),
country AS (SELECT notified_on AS date, count(*) AS cases FROM dated GROUP BY ALL),
gaps AS (
    SELECT care_code AS municipality_code, notified_on + 1 AS silent_from,
        coalesce(lead(notified_on) OVER (w ORDER BY notified_on) - 1, max(notified_on) OVER ())
            AS silent_until,
        notified_on = max(notified_on) OVER w AS ongoing,
        sum(count(*)) OVER w / sum(count(*)) OVER () AS share
    FROM dated GROUP BY care_code, notified_on WINDOW w AS (PARTITION BY care_code)
)
SELECT municipality_code, silent_from, silent_until, ongoing, share * sum(cases) AS expected_cases
FROM gaps JOIN country ON date BETWEEN silent_from AND silent_until
GROUP BY 1, 2, 3, 4, share HAVING expected_cases >= 7
