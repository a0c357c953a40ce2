WITH paths AS (
    SELECT id, last(image_path ORDER BY written_at, is_cell, image_path) FILTER (image_path IS NOT NULL) AS image_path
    FROM (
        SELECT id, image_path, updated_at AS written_at, false AS is_cell FROM images
        UNION ALL
        SELECT row_key, CASE WHEN qualifier = 'image_path' THEN cell_value END, written_at, true
        FROM data_cells
        WHERE qualifier IN ('id', 'keyword', 'image_path', 'features')
    )
    GROUP BY id
)
SELECT 'clusters' AS table_name, keyword AS row_key, cluster_id AS slot, nearest_point AS target FROM current_clusters
UNION ALL
SELECT 'speed', keyword, cluster_index, member_id FROM speed_rows
UNION ALL
SELECT 'images', id, 0, image_path FROM paths
UNION ALL
SELECT 'files', file_path, 0, sha256(content) FROM image_files SEMI JOIN paths ON image_path = file_path
