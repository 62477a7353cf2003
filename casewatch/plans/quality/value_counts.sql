WITH counts AS (
    SELECT column_name, value, count(*) AS occurrences, nullif(count(value), 0) AS filled
    FROM (FROM filled_rows WHERE complete IS NULL)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        cs_sexo, evolucao, classi_fin, uti, vacina_cov, vacina, hospital, sg_uf))
    GROUP BY ALL
)
SELECT column_name, value, occurrences, filled / sum(filled) OVER w * 100 AS filled_pct,
    row_number() OVER (w ORDER BY occurrences DESC, value NULLS LAST) AS position
FROM counts WINDOW w AS (PARTITION BY column_name)
