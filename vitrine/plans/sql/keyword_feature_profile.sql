WITH counts AS (
    SELECT i.keyword, count(*) AS image_count, count(vector) AS usable_count, count(DISTINCT vector) AS distinct_vectors
    FROM images i LEFT JOIN usable_images USING (id)
    WHERE i.keyword IS NOT NULL
    GROUP BY ALL
),
positions AS (
    SELECT keyword, i, avg(x) AS mean, var_pop(x) * count(*) AS squares
    FROM (SELECT keyword, unnest(vector) AS x, generate_subscripts(vector, 1) AS i FROM usable_images)
    GROUP BY ALL
),
moments AS (
    SELECT keyword, list(mean ORDER BY i) AS mean_vector, sum(squares) AS scatter FROM positions GROUP BY ALL
)
FROM counts LEFT JOIN moments USING (keyword)
