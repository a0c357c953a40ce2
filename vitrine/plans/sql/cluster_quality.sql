WITH margins AS (
    SELECT keyword, batch_version, min(distance) AS a, min(distance) FILTER (closeness = 2) AS b
    FROM image_distances
    GROUP BY keyword, batch_version, id
)
SELECT keyword, batch_version, count(*) AS image_count, sum(a * a) AS cost, avg(a) AS mean_distance,
    max(a) AS max_distance, avg(CASE WHEN b = 0 THEN 0 ELSE (b - a) / b END) AS silhouette
FROM margins
GROUP BY ALL
