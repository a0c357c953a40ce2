WITH photos AS (
    FROM assigned_images
    WHERE image_path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY keyword, cluster_id, image_path ORDER BY distance, id) = 1
)
SELECT keyword, cluster_id, (row_number() OVER (PARTITION BY keyword, cluster_id ORDER BY distance, id))::INT AS place,
    id, image_path, distance
FROM photos
QUALIFY place <= 5
