SELECT keyword, batch_version, count(*)::INT AS cluster_count FROM current_clusters GROUP BY ALL
