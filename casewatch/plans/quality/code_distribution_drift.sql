WITH shares AS (
    SELECT source_file, field, coalesce(label, '') AS label, count(*) AS n,
        n / sum(count(*)) OVER (PARTITION BY source_file, field) AS share
    FROM decoded
    UNPIVOT INCLUDE NULLS (
        label FOR field IN (sex, outcome, classification, icu, covid_vaccinated, flu_vaccinated))
    GROUP BY 1, 2, 3
),
base AS (FROM shares WHERE source_file = (SELECT min(source_file) FROM shares))
SELECT own.source_file, field, sum(own.n)::BIGINT AS row_count,
    1 - sum(least(own.share, coalesce(base.share, 0))) AS distance
FROM shares AS own LEFT JOIN base USING (field, label)
WHERE own.source_file > (SELECT min(source_file) FROM shares) GROUP BY ALL
