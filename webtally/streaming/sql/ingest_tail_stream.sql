SELECT
    row_key,
    arg_max(COLUMNS(['time_ms', 'event_type', 'aid', 'uid', 'tid', 'ip']), (file_path, byte_offset)),
    count(*) AS line_count
FROM parsed_lines
WHERE source = 'log_appends' AND reason IS NULL
GROUP BY row_key
