SELECT sg_uf_not AS state, month, field, count(*) AS cases,
    count(*) FILTER (text IS NULL) AS missing,
    count(*) FILTER (code = 9) AS ignored,
    count(*) FILTER (code IN (1, 2) OR (code = 3 AND field = 'evolucao')) AS informative,
    cases - missing - ignored - informative AS invalid,
    informative / cases * 100 AS informative_pct
FROM first_rows
UNPIVOT INCLUDE NULLS ((text, code) FOR field IN (
    (evolucao, evolucao_number) AS evolucao,
    (hospital, hospital_number) AS hospital,
    (uti, uti_number) AS uti,
    (vacina_cov, vacina_cov_number) AS vacina_cov,
    (vacina, vacina_number) AS vacina
))
GROUP BY sg_uf_not, month, field
