SELECT source_file, side,
    row_number() OVER (PARTITION BY source_file, side ORDER BY source_row) AS position, source_row,
    nu_notific, dt_notific, cs_sexo, evolucao, classi_fin, uti, vacina_cov, vacina, sg_uf
FROM (
    SELECT *, 'head' AS side FROM notifications
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY source_row) <= 5
    UNION ALL
    SELECT *, 'tail' AS side FROM notifications
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY source_row DESC) <= 5
)
