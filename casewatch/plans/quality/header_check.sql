WITH all_names AS (SELECT DISTINCT unnest(names) AS name FROM headers)
SELECT source_file, len(list_distinct(names)) AS column_count,
    (SELECT count(*) FROM all_names) AS union_count,
    (
        SELECT coalesce(list(name ORDER BY name), []) FROM all_names
        WHERE NOT list_contains(names, name)
    ) AS absent_columns,
    len(list_distinct(names)) = (SELECT count(*) FROM all_names) AS matches_union,
    complete
FROM headers
