WITH due AS (
    FROM current_clusters c
    WHERE NOT EXISTS (FROM speed_rows s WHERE s.keyword = c.keyword AND s.batch_version >= c.batch_version)
)
SELECT keyword, cluster_index, batch_version, cluster_centroid, cluster_nearest_member, cluster_nearest_member_id,
    false AS refreshed
FROM speed_rows ANTI JOIN due USING (keyword)
UNION ALL
SELECT due.keyword, cluster_index, batch_version, to_base64(cluster_center), features, id, true
FROM due LEFT JOIN described_images ON id = nearest_point
