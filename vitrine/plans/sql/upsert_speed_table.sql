SELECT keyword, cluster_index, keyword || cluster_index AS row_key, written_at, batch_version,
    centre AS cluster_centroid, member AS cluster_nearest_member, member_id
FROM speed_rows
