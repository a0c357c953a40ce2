SELECT id, keyword, distance ** 2 AS weight,
    sum(weight) OVER (PARTITION BY keyword ORDER BY id) AS running_weight,
    sum(weight) OVER (PARTITION BY keyword) AS total_weight
FROM assigned_images
WHERE distance > 0
