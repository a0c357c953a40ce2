WITH others AS (
    SELECT c.keyword, cluster_id, other.id, list_distance(other.vector, example.vector) AS distance
    FROM current_clusters c
    JOIN usable_images example ON example.id = nearest_point AND example.keyword = c.keyword
    JOIN usable_images other ON other.keyword = c.keyword AND other.id <> example.id
)
SELECT keyword, cluster_id, (row_number() OVER (PARTITION BY keyword, cluster_id ORDER BY distance, id))::INT AS place,
    id, distance
FROM others
QUALIFY place <= 5
