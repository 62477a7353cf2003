WITH fates AS (
    SELECT source_file, source_row AS line_no, CASE
        WHEN case_id IS NULL THEN 'bad_key'
        WHEN source_row > min(source_row) OVER (PARTITION BY case_id, source_file) THEN 'duplicate'
        WHEN source_file > min(source_file) OVER (PARTITION BY case_id)
            OR case_id IN (SELECT case_id FROM stored_cases) THEN 'already_present'
        ELSE 'inserted' END AS fate
    FROM decoded_records
)
SELECT source_file, if(headers.complete, 'loaded', 'skipped') AS status,
    count(line_no) AS data_lines,
    count(*) FILTER (headers.complete AND len(fields) > len(headers.names)) AS rejected,
    count(*) FILTER (fate = 'bad_key') AS bad_key,
    count(*) FILTER (fate = 'duplicate') AS duplicate,
    count(*) FILTER (fate = 'already_present') AS already_present,
    count(*) FILTER (fate = 'inserted') AS inserted
FROM headers
LEFT JOIN data_lines USING (source_file)
LEFT JOIN fates USING (source_file, line_no)
GROUP BY 1, 2
