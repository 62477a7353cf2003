WITH latest AS (
    SELECT DISTINCT ON (file_name) file_name, url, coalesce(size_bytes, 0) AS remote_size
    FROM remote_files ORDER BY file_name, checked_at DESC, remote_size DESC, url
)
SELECT file_name, url, remote_size, size_bytes AS local_size, CASE
    WHEN url IS NULL THEN 'orphan'
    WHEN local_size IS NULL THEN 'new'
    WHEN local_size = remote_size THEN 'current'
    ELSE 'changed' END AS action
FROM latest FULL JOIN local_files USING (file_name)
