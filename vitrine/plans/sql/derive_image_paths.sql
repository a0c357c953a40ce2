SELECT keyword, image_url, path AS image_path, nullif(count(path) OVER (PARTITION BY path), 0) AS urls_sharing
FROM (
    SELECT *, CASE WHEN regexp_matches(image_url, '^(?i)https?://[^/?#]') THEN image_path END AS path FROM photo_paths
)
