WITH register AS (
    SELECT *, upper(trim(state, ' ')) AS state_key, upper(trim(municipality_name, ' ')) AS name_key
    FROM municipalities
),
stated AS (
    SELECT case_id, home_code, sg_uf, id_mn_resi,
        (SELECT min(register.state) FROM register WHERE state_key = upper(trim(sg_uf, ' ')))
            AS known_state
    FROM first_rows
),
matched AS (
    SELECT *,
        (SELECT municipality_code FROM register WHERE municipality_code = home_code) AS by_code,
        (
            SELECT CASE WHEN count(*) = 1 THEN min(municipality_code) END FROM register
            WHERE name_key = upper(trim(id_mn_resi, ' '))
                AND (known_state IS NULL OR state_key = upper(trim(sg_uf, ' ')))
        ) AS by_name
    FROM stated
)
SELECT case_id,
    CASE WHEN by_code IS NOT NULL THEN 'code' WHEN by_name IS NOT NULL THEN 'name'
        WHEN known_state IS NOT NULL THEN 'state' ELSE 'none' END AS matched_by,
    municipality_code, region_code, coalesce(register.state, known_state) AS state,
    coalesce(register.state, known_state, sg_uf) IS DISTINCT FROM sg_uf AS state_changed
FROM matched LEFT JOIN register ON municipality_code = coalesce(by_code, by_name)
