WITH downloads AS (
    SELECT row_key AS id,
        last(cell_value ORDER BY written_at, cell_value) FILTER (qualifier = 'keyword') AS keyword,
        last(cell_value ORDER BY written_at, cell_value) FILTER (qualifier = 'image_path') AS image_path
    FROM data_cells
    WHERE qualifier IN ('keyword', 'image_path')
    GROUP BY row_key
),
descriptors AS (
    -- Encoded before repeats are dropped, which would lose the sign of a zero.
    SELECT DISTINCT id, to_base64(unhex(array_to_string([hex(x::BIT::BLOB) FOR x IN features], ''))) AS features
    FROM feature_events SEMI JOIN described_events USING (id)
)
FROM downloads FULL JOIN descriptors USING (id)
