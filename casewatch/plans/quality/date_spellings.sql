WITH texts AS (
    SELECT source_file, source_row, field, text
    FROM (FROM filled_rows WHERE complete IS NULL) UNPIVOT (text FOR field IN (COLUMNS('^dt_')))
),
dates AS (
    SELECT source_file, source_row, replace(name, '_date', '') AS field, date
    FROM decoded UNPIVOT (date FOR name IN (COLUMNS('_date$')))
)
SELECT source_file, field,
    regexp_replace(regexp_replace(text, '\pL', 'a', 'g'), '\d', '9', 'g') AS shape,
    count(*) AS occurrences, count(date) AS readable, min(text) AS example
FROM texts LEFT JOIN dates USING (source_file, source_row, field) GROUP BY ALL
