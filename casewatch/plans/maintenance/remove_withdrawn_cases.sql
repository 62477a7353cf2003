WITH current_issues AS (
    SELECT source_file FROM notifications GROUP BY source_file
    QUALIFY row_number() OVER (
        PARTITION BY string_split(source_file, '-')[1]
        ORDER BY max(published_at) DESC, source_file DESC) = 1
),
gone AS (
    SELECT case_id, source_file AS last_file FROM latest_rows
    ANTI JOIN (FROM decoded SEMI JOIN current_issues USING (source_file)) USING (case_id)
)
SELECT stored_cases.*, last_file IS NOT NULL AS withdrawn, last_file
FROM stored_cases LEFT JOIN gone USING (case_id)
