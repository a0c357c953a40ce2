WITH members AS (
    FROM (FROM first_members UNION ALL BY NAME FROM assigned_events)
    QUALIFY row_number() OVER (
        PARTITION BY keyword, batch_version, cluster_index ORDER BY distance, emitted_at NULLS FIRST, id
    ) = 1
)
SELECT keyword, cluster_index, batch_version, centre AS cluster_centroid, id AS member_id, distance,
    CASE WHEN id IS NOT NULL THEN emitted_at IS NULL END AS from_snapshot
FROM current_clusters LEFT JOIN members USING (keyword, batch_version, cluster_index)
