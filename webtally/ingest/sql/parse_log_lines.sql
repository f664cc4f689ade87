SELECT
    file_path, byte_offset, log_ms, row_key, time_ms, event_type, aid, uid, tid, ip,
    count(cell_value)::INT AS cell_count
FROM line_cells
GROUP BY ALL
