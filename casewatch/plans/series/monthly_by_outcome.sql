SELECT outcome, month, count(*) AS cases, row_number() OVER (
    ORDER BY month NULLS LAST, count(*) DESC, outcome NULLS LAST) AS position
FROM held_cases GROUP BY outcome, month
