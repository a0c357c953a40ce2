WITH shifts AS (
    SELECT n.keyword, n.batch_version, o.batch_version AS previous_version,
        CASE WHEN n.cluster_id = o.cluster_id THEN list_distance(n.centre, o.centre) END AS shift
    FROM clusters n JOIN clusters o ON o.keyword = n.keyword AND o.recency = n.recency + 1
)
SELECT keyword, batch_version, previous_version, count(shift)::INT AS paired,
    (count(*) FILTER (shift < 0.001))::INT AS converged_count, max(shift) AS max_shift, converged_count >= 3 AS settled
FROM shifts
GROUP BY keyword, batch_version, previous_version
