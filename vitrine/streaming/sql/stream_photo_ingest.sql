SELECT keyword, image_url,
    left(sha256(concat_ws(':', strlen(keyword), keyword, image_url)), 32)::UUID::VARCHAR AS id,
    image_path, octet_length(content) AS size_bytes
FROM photo_paths JOIN remote_media ON url = image_url
WHERE http_status = 200 AND content IS NOT NULL AND regexp_matches(url, '^(?i:https?)://[^/?#]')
