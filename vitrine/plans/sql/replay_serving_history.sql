WITH candidates AS (
    FROM first_members UNION ALL BY NAME FROM assigned_events WHERE epoch_us(emitted_at) >= 1000 * batch_version
),
dated AS (
    SELECT r.*, (
        SELECT max(batch_version) FROM batch_clusters b
        WHERE b.keyword = r.keyword AND 1000 * batch_version <= epoch_us(requested_at)
    ) AS batch_version
    FROM image_requests r
),
shown AS (
    SELECT d.*, c.id AS member_id
    FROM dated d LEFT JOIN candidates c
        ON c.keyword = d.keyword AND c.batch_version = d.batch_version AND c.cluster_index = d.cluster_index
        AND coalesce(emitted_at <= requested_at, true)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance, emitted_at NULLS FIRST, c.id) = 1
),
located AS (
    SELECT shown.*, coalesce(image_path, cell_value) AS image_path
    FROM shown LEFT JOIN images ON id = member_id
        LEFT JOIN data_cells ON row_key = member_id AND qualifier = 'image_path' AND written_at <= requested_at
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY written_at DESC, cell_value DESC) = 1
)
SELECT request_id,
    CASE WHEN keyword IS NULL OR cluster_index IS NULL THEN 400 WHEN content IS NULL THEN 404 ELSE 200 END
        AS http_status,
    batch_version, member_id, image_path, sha256(content) AS sha256
FROM located LEFT JOIN image_files ON file_path = image_path
