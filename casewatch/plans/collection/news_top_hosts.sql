WITH hosts AS (
    SELECT date_trunc('month', asked_at)::DATE AS month,
        regexp_extract(lower(source), '^https?://([^/:?#]*)', 1) AS host,
        count(*) AS mentions, count(DISTINCT response_id) AS responses
    FROM news_sources JOIN news_responses USING (response_id) WHERE host <> '' GROUP BY ALL
)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY mentions DESC, host) AS position,
    host, mentions, responses
FROM hosts QUALIFY position <= 10
