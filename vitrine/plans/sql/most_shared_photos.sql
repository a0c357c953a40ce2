WITH shares AS (
    SELECT keyword, image_url, count(*) AS status_count FROM keyword_photos GROUP BY ALL
),
totals AS (
    SELECT keyword, count(DISTINCT status_id) AS total FROM keyword_photos GROUP BY ALL
)
SELECT keyword, (row_number() OVER (PARTITION BY keyword ORDER BY status_count DESC, image_url))::INT AS place,
    image_url, status_count, status_count / total AS share
FROM shares JOIN totals USING (keyword)
QUALIFY place <= 3
