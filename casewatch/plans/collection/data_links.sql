SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY place) AS position, file_name, url
FROM links
