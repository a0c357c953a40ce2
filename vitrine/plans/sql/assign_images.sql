SELECT id, keyword, cluster_id, cluster_index, distance FROM assigned_images
