WITH candidates AS (
    FROM first_members UNION ALL BY NAME FROM assigned_events WHERE in_force
)
SELECT keyword, batch_version, cluster_index, count(emitted_at) AS event_count,
    first(id ORDER BY candidates.distance, emitted_at NULLS FIRST, id) AS member_id,
    min(candidates.distance) AS distance, clusters.recency = 1 AS is_current
FROM clusters LEFT JOIN candidates USING (keyword, batch_version, cluster_index)
GROUP BY ALL
