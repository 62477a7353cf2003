SELECT column_name, position, replace(lower(column_type), 'varchar', 'string') AS data_type,
    (SELECT count(*) FROM stored_cases) AS row_count, non_null
FROM (SELECT *, row_number() OVER () - 1 AS position FROM (DESCRIBE stored_cases))
JOIN (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM stored_cases)
    ON COLUMNS(*) INTO NAME column_name VALUE non_null
) USING (column_name)
