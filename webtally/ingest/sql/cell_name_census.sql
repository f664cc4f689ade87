SELECT
    cell_name, count(*) AS line_count,
    count(*) FILTER (json_type = 'VARCHAR') AS string_count,
    count(*) FILTER (json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_count,
    count(*) FILTER (json_type = 'BOOLEAN') AS boolean_count,
    count(*) FILTER (json_type IN ('OBJECT', 'ARRAY')) AS nested_count,
    count(*) FILTER (json_type = 'NULL') AS null_count,
    count(*) FILTER (cell_value = '') AS empty_count,
    (max(length(cell_value)) FILTER (json_type = 'VARCHAR'))::INT AS longest_string
FROM line_cells
GROUP BY cell_name
