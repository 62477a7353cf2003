WITH issues AS (
    SELECT DISTINCT ON (case_id, published_at) case_id, published_at, case_values
    FROM decoded WHERE case_id IS NOT NULL
    ORDER BY case_id, published_at, source_file DESC, source_row DESC
),
starts AS (
    FROM issues
    QUALIFY case_values
        IS DISTINCT FROM lag(case_values) OVER (PARTITION BY case_id ORDER BY published_at)
)
SELECT case_id, row_number() OVER w AS version, published_at AS valid_from,
    lead(published_at) OVER w AS valid_to, unnest(case_values)
FROM starts WINDOW w AS (PARTITION BY case_id ORDER BY published_at)
