SELECT *, row_number() OVER (ORDER BY date) AS position
FROM (
    SELECT notified_on AS date, count(*) AS cases FROM stored_cases
    WHERE date IS NOT NULL GROUP BY date ORDER BY date DESC LIMIT 30
)
