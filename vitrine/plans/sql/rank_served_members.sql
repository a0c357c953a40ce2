SELECT keyword, cluster_index, member_id, list_distance(member, centre) AS member_distance,
    count(*) FILTER (list_distance(vector, centre) < list_distance(member, centre)) AS nearer_images,
    min(list_distance(vector, centre)) AS best_distance
FROM speed_rows LEFT JOIN usable_images USING (keyword)
GROUP BY ALL
