WITH members AS (
    SELECT 'batch' AS layer, keyword, cluster_index, nearest_point AS member_id FROM current_clusters
    UNION ALL SELECT 'speed', keyword, cluster_index, member_id FROM speed_rows
)
SELECT m.*,
    CASE
        WHEN i.id IS NULL THEN 'no_image'
        WHEN i.keyword IS DISTINCT FROM m.keyword THEN 'other_keyword'
        WHEN i.id NOT IN (SELECT id FROM described_images) THEN 'bad_features'
        WHEN file_path IS NULL THEN 'no_file'
        ELSE 'ok'
    END AS verdict
FROM members m LEFT JOIN images i ON i.id = member_id LEFT JOIN image_files ON file_path = image_path
