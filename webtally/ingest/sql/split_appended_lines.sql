WITH blocks AS (
    SELECT file_path, block_no, sum(octet_length(payload)) OVER (PARTITION BY file_path ORDER BY block_no) AS end_byte
    FROM log_appends
)
SELECT file_path, byte_offset, line_bytes, line_text, min(block_no) AS last_block
FROM appended_lines JOIN blocks USING (file_path)
WHERE end_byte >= byte_offset + line_bytes
GROUP BY ALL
