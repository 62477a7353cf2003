WITH both_versions AS (
    SELECT 'kept' AS version, * FROM appended_cases
    UNION ALL BY NAME SELECT 'latest' AS version, case_id, unnest(case_values) FROM latest_rows
)
SELECT case_id, field,
    max(text) FILTER (version = 'kept') AS kept_value,
    max(text) FILTER (version = 'latest') AS latest_value,
    NOT bool_or(inserted) AS "stored"
FROM (SELECT * REPLACE (notified_on::VARCHAR AS notified_on) FROM both_versions)
UNPIVOT INCLUDE NULLS (text FOR field IN (COLUMNS(* EXCLUDE (version, case_id, inserted))))
GROUP BY case_id, field
HAVING count(*) = 2 AND kept_value IS DISTINCT FROM latest_value
