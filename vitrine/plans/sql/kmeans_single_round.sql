WITH means AS (
    SELECT keyword, cluster_id, i, count(*) AS cardinality, avg(x) AS x
    FROM (SELECT keyword, cluster_id, unnest(vector) AS x, generate_subscripts(vector, 1) AS i FROM assigned_images)
    GROUP BY ALL
)
SELECT keyword, cluster_id, cardinality,
    list(x ORDER BY i) AS new_center,
    list_distance(new_center, centre) AS shift,
    shift < 0.001 AS converged
FROM means JOIN current_clusters USING (keyword, cluster_id)
GROUP BY keyword, cluster_id, cardinality, centre
