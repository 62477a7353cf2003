SELECT column_name, position, position // 10 AS block, coalesce(non_null, 0) AS non_null,
    (SELECT count(*) FROM notifications) - coalesce(non_null, 0) AS missing,
    coalesce(data_type, 'empty') AS data_type
FROM (
    SELECT column_name, row_number() OVER () - 1 AS position
    FROM (DESCRIBE SELECT * EXCLUDE (source_file, source_row, published_at) FROM notifications)
)
LEFT JOIN (FROM filled_columns WHERE source_file IS NULL) USING (column_name)
