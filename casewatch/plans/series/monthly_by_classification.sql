SELECT classification, month, count(*) AS cases, row_number() OVER (
    ORDER BY month NULLS LAST, count(*) DESC, classification NULLS LAST) AS position
FROM held_cases GROUP BY classification, month
