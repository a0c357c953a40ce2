WITH members AS (
    FROM (FROM first_members UNION ALL BY NAME FROM assigned_events)
    WHERE recency = 1
    QUALIFY (
        distance < min(distance) OVER (
            PARTITION BY keyword, cluster_index ORDER BY emitted_at NULLS FIRST, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
    ) IS NOT FALSE
)
SELECT id, keyword, cluster_index, emitted_at, distance,
    lag(id) OVER (PARTITION BY keyword, cluster_index ORDER BY emitted_at NULLS FIRST, id) AS previous_id
FROM members
QUALIFY emitted_at IS NOT NULL
