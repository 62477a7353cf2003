WITH RECURSIVE present AS MATERIALIZED (
    SELECT case_id, outcome, replace(field, '_number', '') AS sign
    FROM first_rows
    UNPIVOT (code FOR field IN (
        febre_number, tosse_number, garganta_number, dispneia_number, saturacao_number,
        diarreia_number, perd_olft_number, cardiopati_number, diabetes_number, obesidade_number,
        asma_number))
    WHERE code = 1
),
subsets AS (
    SELECT case_id, outcome, sign AS signs, sign AS last, 1::BIGINT AS size FROM present
    UNION ALL
    SELECT case_id, subsets.outcome, signs || '+' || sign, sign, size + 1
    FROM subsets JOIN present USING (case_id) WHERE sign > last
)
SELECT signs, size AS sign_count, count(*) AS cases, count(*) FILTER (outcome = 'Óbito') AS deaths,
    deaths / cases * 100 AS mortality_pct
FROM subsets GROUP BY signs, size HAVING cases * 100 >= (SELECT count(*) FROM first_rows)
