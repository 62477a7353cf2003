SELECT response_id,
    regexp_replace(content, '^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$', '', 'g') AS news_summary,
    coalesce(urls, []) AS sources
FROM news_responses LEFT JOIN (
    SELECT response_id, list(source ORDER BY tool_place, place) AS urls
    FROM news_sources GROUP BY ALL
) USING (response_id)
