WITH candidates AS (
    SELECT row_key AS id, qualifier, cell_value AS value, written_at, true AS is_cell
    FROM data_cells
    WHERE qualifier IN ('id', 'keyword', 'image_path', 'features')
    UNION ALL
    SELECT id, unnest(['id', 'keyword', 'image_path', 'features']), unnest([id, keyword, image_path, features]),
        updated_at, false
    FROM images
),
merged AS (
    SELECT id,
        last(value ORDER BY written_at, is_cell, value) FILTER (qualifier = 'keyword') AS keyword,
        last(value ORDER BY written_at, is_cell, value) FILTER (qualifier = 'image_path') AS image_path,
        last(value ORDER BY written_at, is_cell, value) FILTER (qualifier = 'features') AS features,
        max(written_at) AS updated_at
    FROM candidates
    WHERE value IS NOT NULL
    GROUP BY id
)
SELECT m.*,
    CASE
        WHEN i.id IS NULL THEN 'inserted'
        WHEN (m.keyword, m.image_path, m.features) IS DISTINCT FROM (i.keyword, i.image_path, i.features) THEN 'updated'
        ELSE 'unchanged'
    END AS action
FROM merged m LEFT JOIN images i ON i.id = m.id
