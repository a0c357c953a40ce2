-- Vectors are stored as consecutive big-endian doubles; a cast through BIT reads one of them.
WITH image_bytes AS (
    SELECT *,
        CASE WHEN regexp_full_match(features, '[A-Za-z0-9+/]*={0,2}') AND length(features) % 4 = 0
            THEN from_base64(features) END AS bytes
    FROM images
),
image_values AS (
    SELECT *, [bytes[8 * i + 1:8 * i + 8]::BIT::DOUBLE FOR i IN range(octet_length(bytes) // 8)] AS numbers
    FROM image_bytes
),
described_images AS (
    SELECT id, keyword, image_path, features, numbers AS vector
    FROM image_values
    WHERE octet_length(bytes) = 8 * 144 AND list_bool_and([isfinite(x) FOR x IN numbers])
),
usable_images AS (
    SELECT * FROM described_images WHERE keyword IS NOT NULL
),
described_events AS (
    SELECT DISTINCT ON (id) id, keyword, emitted_at, features AS vector
    FROM feature_events
    WHERE len(features) = 144 AND len([x FOR x IN features IF isfinite(x)]) = 144
),
usable_events AS (
    SELECT * FROM described_events WHERE keyword IS NOT NULL
),
clusters AS (
    SELECT *,
        [cluster_center[8 * i + 1:8 * i + 8]::BIT::DOUBLE FOR i IN range(144)] AS centre,
        (row_number() OVER (PARTITION BY keyword, batch_version ORDER BY cluster_id) - 1)::INT AS cluster_index,
        dense_rank() OVER (PARTITION BY keyword ORDER BY batch_version DESC) AS recency
    FROM batch_clusters
),
current_clusters AS (
    SELECT * FROM clusters WHERE recency = 1
),
image_distances AS (
    SELECT id, keyword, image_path, vector, batch_version, recency, cluster_id, cluster_index,
        list_distance(vector, centre) AS distance,
        row_number() OVER (PARTITION BY id, batch_version ORDER BY distance, cluster_id) AS closeness
    FROM usable_images JOIN clusters USING (keyword)
),
assigned_images AS (
    SELECT * FROM image_distances WHERE recency = 1 AND closeness = 1
),
-- Each event with its nearest cluster in every batch of its keyword.
assigned_events AS (
    SELECT id, keyword, emitted_at, vector, batch_version, recency, cluster_id, cluster_index,
        list_distance(vector, centre) AS distance,
        batch_version = max(batch_version) FILTER (batch_version <= epoch_ms(emitted_at))
            OVER (PARTITION BY id) AS in_force
    FROM usable_events JOIN clusters USING (keyword)
    QUALIFY row_number() OVER (PARTITION BY id, batch_version ORDER BY distance, cluster_id) = 1
),
first_members AS (
    SELECT c.keyword, batch_version, recency, cluster_index, id, list_distance(vector, centre) AS distance
    FROM clusters c JOIN described_images ON id = nearest_point
),
speed_rows AS (
    SELECT *, cluster_nearest_member_id AS member_id,
        [from_base64(cluster_centroid)[8 * i + 1:8 * i + 8]::BIT::DOUBLE FOR i IN range(144)] AS centre,
        [from_base64(cluster_nearest_member)[8 * i + 1:8 * i + 8]::BIT::DOUBLE FOR i IN range(144)] AS member
    FROM speed_writes
    QUALIFY row_number() OVER (PARTITION BY keyword, cluster_index ORDER BY written_at DESC) = 1
),
shown_pictures AS (
    SELECT s.keyword, cluster_index, member_id, image_path,
        octet_length(content) AS size_bytes, sha256(content) AS sha256
    FROM speed_rows s LEFT JOIN images ON id = member_id LEFT JOIN image_files ON file_path = image_path
),
data_cells AS (
    SELECT DISTINCT row_key, qualifier, written_at, cell_value
    FROM image_cells
    WHERE column_family = 'data' AND cell_value IS NOT NULL
),
status_tokens AS (
    SELECT DISTINCT status_id, created_at,
        [m.url FOR m IN list_concat(extended_media, media) IF m.type = 'photo' AND m.url IS NOT NULL] AS photos,
        lower(unnest(regexp_extract_all(text, '[\pL\pN]+'))) AS token
    FROM statuses
),
keyword_statuses AS (
    SELECT status_id, created_at, photos, keyword FROM status_tokens JOIN tracked_keywords ON token = lower(keyword)
),
keyword_photos AS (
    SELECT DISTINCT status_id, keyword, unnest(photos) AS image_url FROM keyword_statuses
),
photo_paths AS (
    SELECT DISTINCT keyword, image_url,
        regexp_extract(image_url, '^(?:[^:/?#]+:)?(?://[^/?#]*)?([^#]*)', 1) AS file,
        rtrim(regexp_replace('/images/' || keyword || '/' || file, '/+', '/', 'g'), '/') AS image_path
    FROM keyword_photos
),
parsed_lines AS (
    SELECT file_name, line_no, parts[2] AS tag,
        CASE WHEN list_bool_and([
            regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(x AS DOUBLE)) IS TRUE
            FOR x IN pieces
        ]) THEN try_cast(pieces AS DOUBLE[]) END AS point
    FROM (
        SELECT *, string_split(regexp_replace(line, '[^ -~]', '', 'g'), ';') AS parts,
            string_split(trim(parts[1]), ' ') AS pieces
        FROM point_lines
    )
)
