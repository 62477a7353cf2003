SELECT state, month, count(*) AS cases, row_number() OVER (
    ORDER BY month NULLS LAST, count(*) DESC, state NULLS LAST) AS position
FROM held_cases GROUP BY state, month
