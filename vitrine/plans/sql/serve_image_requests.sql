SELECT request_id,
    CASE WHEN keyword IS NULL OR cluster_index IS NULL THEN 400 WHEN size_bytes IS NULL THEN 404 ELSE 200 END
        AS http_status,
    member_id, image_path, size_bytes, sha256
FROM image_requests LEFT JOIN shown_pictures USING (keyword, cluster_index)
