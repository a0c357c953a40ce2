WITH restored AS (
    FROM speed_rows QUALIFY batch_version = max(batch_version) OVER (PARTITION BY keyword)
),
candidates AS (
    SELECT keyword, cluster_index, batch_version, id, list_distance(vector, centre) AS distance, emitted_at
    FROM usable_events JOIN restored USING (keyword)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, cluster_index) = 1
    UNION ALL
    SELECT keyword, cluster_index, batch_version, member_id, list_distance(member, centre), NULL FROM restored
)
SELECT keyword, cluster_index, batch_version, id AS member_id, distance, emitted_at IS NOT NULL AS replaced
FROM candidates
QUALIFY row_number() OVER (PARTITION BY keyword, cluster_index ORDER BY distance, emitted_at NULLS FIRST, id) = 1
