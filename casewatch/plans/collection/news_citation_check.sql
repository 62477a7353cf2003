WITH citations AS (
    SELECT response_id, rtrim(
        unnest(regexp_extract_all(content, 'https?://[^\t-\r\x85\p{Z}"()\[\]<>]*')), '.,;'
    ) AS url
    FROM news_responses
)
SELECT response_id, url, count(*) AS mentions, EXISTS (
    FROM news_sources WHERE news_sources.response_id = citations.response_id AND source = url
) AS in_sources
FROM citations GROUP BY response_id, url
