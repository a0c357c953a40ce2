SELECT DISTINCT e.id, e.keyword,
    CASE WHEN u.id IS NULL THEN 'invalid' WHEN a.id IS NULL THEN 'no_snapshot' ELSE 'assigned' END AS outcome,
    batch_version, cluster_index, distance
FROM feature_events e
LEFT JOIN usable_events u ON u.id = e.id
LEFT JOIN assigned_events a ON a.id = e.id AND in_force
