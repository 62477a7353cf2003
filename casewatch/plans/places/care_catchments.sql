WITH RECURSIVE towns AS MATERIALIZED (
    SELECT code,
        (SELECT coalesce(sum(cases), 0) FROM flows WHERE care_code = code) AS size,
        (
            SELECT first(care_code ORDER BY cases DESC, care_code <> home_code, care_code)
            FROM flows WHERE home_code = code
        ) AS main
    FROM (SELECT home_code AS code FROM flows UNION SELECT care_code FROM flows)
),
parents AS MATERIALIZED (
    SELECT own.code, other.code AS parent
    FROM towns AS own LEFT JOIN towns AS other ON own.main = other.code AND other.size > own.size
),
chains AS (
    SELECT code, parent, code AS centre, 0::BIGINT AS hops FROM parents WHERE parent IS NULL
    UNION ALL
    SELECT parents.*, centre, hops + 1 FROM parents JOIN chains ON parents.parent = chains.code
)
SELECT code AS municipality_code, parent AS parent_code, centre AS centre_code, hops FROM chains
