SELECT row_key, qualifier, cell_value, written_at, count(*) OVER (PARTITION BY row_key, qualifier) AS versions
FROM data_cells
QUALIFY row_number() OVER (PARTITION BY row_key, qualifier ORDER BY written_at DESC, cell_value DESC) = 1
