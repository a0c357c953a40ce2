SELECT keyword, count(*) AS vector_count, dimension,
    min(size) AS min_dimension, max(size) AS max_dimension, count(*) FILTER (size <> dimension) AS mismatches
FROM (
    SELECT keyword, len(numbers)::INT AS size, first(size) OVER (PARTITION BY keyword ORDER BY id) AS dimension
    FROM image_values
    WHERE keyword IS NOT NULL AND octet_length(bytes) > 0 AND octet_length(bytes) % 8 = 0
)
GROUP BY keyword, dimension
