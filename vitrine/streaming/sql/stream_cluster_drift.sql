WITH positions AS (
    SELECT keyword, cluster_id, i, count(*) AS events, avg(x) AS mean, avg(distance) AS radius
    FROM (SELECT *, unnest(vector) AS x, generate_subscripts(vector, 1) AS i FROM assigned_events WHERE recency = 1)
    GROUP BY ALL
),
means AS (
    SELECT keyword, cluster_id, events, list(mean ORDER BY i) AS stream_mean, min(radius) AS mean_distance
    FROM positions
    GROUP BY ALL
)
SELECT keyword, cluster_id, coalesce(events, 0) AS event_count, stream_mean,
    list_distance(stream_mean, centre) AS drift, mean_distance
FROM current_clusters LEFT JOIN means USING (keyword, cluster_id)
