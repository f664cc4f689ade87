SELECT file_path, byte_offset, reason, line_text FROM parsed_lines WHERE source = 'log_lines' AND reason IS NOT NULL
