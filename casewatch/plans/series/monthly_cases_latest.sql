SELECT *, row_number() OVER (ORDER BY month) AS position
FROM (
    SELECT month, count(*) AS cases FROM held_cases
    WHERE month IS NOT NULL GROUP BY month ORDER BY month DESC LIMIT 12
)
