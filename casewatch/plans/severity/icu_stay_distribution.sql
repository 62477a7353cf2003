SELECT sg_uf_not AS state, classification, count(*) AS stays, avg(stay) AS mean_days,
    quantile_cont(stay, 0.5) AS median_days, quantile_cont(stay, 0.9) AS p90_days,
    max(stay) AS max_days
FROM first_rows WHERE stay > 0 GROUP BY sg_uf_not, classification
