SELECT keyword, cluster_id,
    first(id ORDER BY distance, id) AS nearest_id,
    min(distance) AS nearest_distance,
    first(id ORDER BY distance, id) FILTER (closeness = 1) AS member_id,
    min(distance) FILTER (closeness = 1) AS member_distance,
    nearest_id <> nearest_point AS changed
FROM image_distances JOIN current_clusters USING (keyword, batch_version, cluster_id)
GROUP BY keyword, cluster_id, nearest_point
