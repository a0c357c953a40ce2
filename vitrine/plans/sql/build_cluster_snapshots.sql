SELECT c.keyword, batch_version,
    list(centre ORDER BY cluster_id) AS cluster_centers,
    list(nearest_point ORDER BY cluster_id) AS cluster_nearest_point_ids,
    list(vector ORDER BY cluster_id) AS cluster_nearest_points
FROM current_clusters c LEFT JOIN described_images ON id = nearest_point
GROUP BY ALL
