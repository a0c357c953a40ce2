WITH loaded AS (
    SELECT keyword, max(batch_version) AS seen FROM speed_writes GROUP BY keyword
)
SELECT keyword, batch_version, cluster_index, centre AS cluster_centroid, id AS member_id, distance,
    clusters.recency = 1 AS is_current
FROM clusters LEFT JOIN first_members USING (keyword, batch_version, cluster_index) LEFT JOIN loaded USING (keyword)
WHERE seen IS NULL OR batch_version > seen
