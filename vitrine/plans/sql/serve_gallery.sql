SELECT keyword, cluster_index, member_id, image_path, size_bytes, sha256
FROM current_clusters LEFT JOIN shown_pictures USING (keyword, cluster_index)
