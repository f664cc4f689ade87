WITH stored_cells AS (
    SELECT row_key, cell_name, cell_value
    FROM (SELECT row_key, time_ms AS time, event_type AS type, aid, uid, tid, ip FROM log_rows)
        UNPIVOT INCLUDE NULLS (cell_value FOR cell_name IN (time, type, aid, uid, tid, ip))
    UNION ALL
    SELECT row_key, unnest(more_cells, recursive := true) FROM log_rows
),
cells AS (
    SELECT row_key, cell_name, last(cell_value ORDER BY file_path, byte_offset) FILTER (cell_value IS NOT NULL) AS text
    FROM (
        SELECT *, '' AS file_path, 0 AS byte_offset FROM stored_cells
        UNION ALL
        SELECT row_key, cell_name, cell_value, file_path, byte_offset
        FROM line_cells JOIN file_ranges USING (file_path)
        WHERE byte_offset >= start_byte AND byte_offset < end_byte
    )
    GROUP BY row_key, cell_name
)
SELECT
    row_key,
    max(text) FILTER (cell_name = 'time') AS time_ms, max(text) FILTER (cell_name = 'type') AS event_type,
    max(text) FILTER (cell_name = 'aid') AS aid, max(text) FILTER (cell_name = 'uid') AS uid,
    max(text) FILTER (cell_name = 'tid') AS tid, max(text) FILTER (cell_name = 'ip') AS ip,
    (count(text) FILTER (cell_name NOT IN ('time', 'type', 'aid', 'uid', 'tid', 'ip')))::INT AS more_count
FROM cells
GROUP BY row_key
