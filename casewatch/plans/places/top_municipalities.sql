WITH counts AS (
    SELECT municipalities.state, month, municipality_code, municipality_name, count(*) AS cases
    FROM first_rows JOIN municipalities ON home_code = municipality_code
    WHERE month IS NOT NULL GROUP BY ALL
)
SELECT state, month, row_number() OVER (w ORDER BY cases DESC, municipality_code) AS position,
    municipality_code, municipality_name, cases, cases / sum(cases) OVER w * 100 AS share_pct
FROM counts WINDOW w AS (PARTITION BY state, month) QUALIFY position <= 5
