WITH latest_pages AS (
    SELECT *, page_id IN (SELECT page_id FROM links) AS has_link FROM portal_pages
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) = 1
),
problems AS (
    SELECT CASE WHEN coalesce(html, '') = '' THEN 'empty_page' ELSE 'no_links' END AS problem,
        url AS source,
        (
            SELECT list_sort(list(DISTINCT href)) FROM anchors
            WHERE anchors.page_id = latest_pages.page_id AND regexp_matches(href, '\.[cC][sS][vV]')
        ) AS near_misses
    FROM latest_pages WHERE NOT has_link
    UNION ALL
    SELECT CASE WHEN complete IS NULL THEN 'not_extract' WHEN NOT complete THEN 'incomplete'
        ELSE 'no_cases' END, source_file, NULL
    FROM (SELECT DISTINCT source_file FROM extract_lines) LEFT JOIN headers USING (source_file)
    WHERE source_file NOT IN (SELECT source_file FROM decoded_records WHERE case_id IS NOT NULL)
    UNION ALL SELECT 'empty_portal', NULL, NULL WHERE NOT EXISTS (FROM latest_pages WHERE has_link)
    UNION ALL SELECT 'empty_folder', NULL, NULL WHERE NOT EXISTS (FROM headers)
)
SELECT problem, source, coalesce(near_misses, []) AS near_misses FROM problems
