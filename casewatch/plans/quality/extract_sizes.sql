SELECT source_file,
    (SELECT count(*) FROM records WHERE source_file = headers.source_file) AS row_count,
    len(names) AS column_count
FROM headers
UNION ALL SELECT NULL, count(*), NULL FROM records
