SELECT sg_uf_not AS state, dt_entuti_date + night::INTEGER AS date, count(*) AS patients,
    count(*) FILTER (night = 0) AS admissions
FROM (SELECT sg_uf_not, dt_entuti_date, unnest(range(stay)) AS night FROM first_rows)
WHERE date <= (SELECT max(notified_on) FROM first_rows) GROUP BY ALL
