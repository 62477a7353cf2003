WITH pairs AS (
    SELECT source_file AS later_file, lag(source_file) OVER (
        PARTITION BY split_part(source_file, '-', 1) ORDER BY max(published_at), source_file
    ) AS previous_file
    FROM notifications GROUP BY source_file QUALIFY previous_file IS NOT NULL
),
firsts AS (
    SELECT source_file, case_id, min(source_row) AS source_row
    FROM decoded WHERE case_id IS NOT NULL GROUP BY ALL
),
contents AS (
    SELECT * EXCLUDE (complete, source_row, published_at, nu_notific)
    FROM filled_rows JOIN firsts USING (source_file, source_row) WHERE complete IS NULL
),
compared AS (
    SELECT later_file, case_id, previous_file, field,
        bool_or(source_file = later_file) AS in_later,
        bool_or(source_file = previous_file) AS in_previous,
        count(DISTINCT coalesce(text, '')) > 1 AS differs
    FROM contents
    UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (source_file, case_id))))
    JOIN pairs ON source_file IN (later_file, previous_file)
    GROUP BY ALL
)
SELECT later_file AS source_file, case_id, previous_file,
    if(NOT in_previous, 'added', if(NOT in_later, 'removed', 'changed')) AS change,
    coalesce(list(field ORDER BY field) FILTER (differs), []) AS changed_fields
FROM compared WHERE differs OR in_later <> in_previous GROUP BY ALL
