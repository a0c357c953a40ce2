WITH named AS (
    SELECT image_path AS file_path, id FROM images WHERE image_path IS NOT NULL
    UNION SELECT cell_value, row_key FROM data_cells WHERE qualifier = 'image_path'
)
SELECT file_path, 'missing_file' AS problem, count(*) AS image_count, NULL::BIGINT AS size_bytes
FROM named ANTI JOIN image_files USING (file_path)
GROUP BY file_path
UNION ALL
SELECT file_path, 'orphan_file', 0, octet_length(content) FROM image_files ANTI JOIN named USING (file_path)
