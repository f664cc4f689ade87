SELECT row_key, cell_name, last(cell_value ORDER BY file_path, byte_offset) AS cell_value
FROM line_cells
WHERE folder_day >= DATE '2019-03-03' AND cell_value IS NOT NULL
GROUP BY row_key, cell_name
