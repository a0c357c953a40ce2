SELECT id, keyword, cluster_id,
    list_sum([(pair[1] - pair[2]) ** 2 FOR pair IN list_zip(vector, centre)]) AS squared_distance,
    avg(squared_distance) OVER (PARTITION BY keyword, cluster_id) AS cluster_mean_squared
FROM assigned_images JOIN current_clusters USING (keyword, cluster_id)
QUALIFY squared_distance > 2 * cluster_mean_squared
