SELECT o.keyword, o.cluster_id AS old_cluster_id, n.cluster_id AS new_cluster_id, count(*) AS image_count,
    count(*) / sum(count(*)) OVER (PARTITION BY o.keyword, o.cluster_id) AS share
FROM image_distances o JOIN assigned_images n USING (id)
WHERE o.recency = 2 AND o.closeness = 1
GROUP BY o.keyword, o.cluster_id, n.cluster_id
