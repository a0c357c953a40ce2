WITH unused AS (
    (
        SELECT keyword, unnest([1, 2, 3]) AS cluster_id FROM batch_clusters
        UNION SELECT keyword, cluster_id FROM current_clusters
    )
    EXCEPT SELECT keyword, cluster_id FROM assigned_images
)
SELECT keyword, cluster_id,
    CASE
        WHEN c.centre IS NULL THEN 'absent'
        WHEN EXISTS (
            FROM current_clusters o WHERE o.keyword = c.keyword AND o.cluster_id < c.cluster_id AND o.centre = c.centre
        ) THEN 'duplicate'
        ELSE 'no_members'
    END AS reason
FROM unused LEFT JOIN current_clusters c USING (keyword, cluster_id)
