WITH one_seed AS (
    SELECT keyword, 1 AS cluster_id, id, vector AS cluster_center, NULL::DOUBLE AS total_weight
    FROM usable_images
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY id) = 1
),
second_draw AS (
    SELECT keyword, i.id, vector, list_distance(vector, cluster_center) ** 2 AS weight,
        sum(weight) OVER (PARTITION BY keyword ORDER BY i.id) AS running,
        sum(weight) OVER (PARTITION BY keyword) AS total
    FROM usable_images i JOIN one_seed USING (keyword)
),
second_seed AS (
    SELECT keyword, 2 AS cluster_id, id, vector AS cluster_center, total
    FROM second_draw
    WHERE total > 0 AND running >= 0.37 * total
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY id) = 1
),
third_draw AS (
    SELECT keyword, i.id, vector, least(weight, list_distance(vector, cluster_center) ** 2) AS lesser,
        sum(lesser) OVER (PARTITION BY keyword ORDER BY i.id) AS running,
        sum(lesser) OVER (PARTITION BY keyword) AS total
    FROM second_draw i JOIN second_seed USING (keyword)
),
third_seed AS (
    SELECT keyword, 3 AS cluster_id, id, vector, total
    FROM third_draw
    WHERE total > 0 AND running >= 0.73 * total
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY id) = 1
)
FROM one_seed UNION ALL FROM second_seed UNION ALL FROM third_seed
