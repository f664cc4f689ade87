WITH files AS (
    SELECT
        md5(file_path) AS path_md5,
        sum(octet_length(payload)) AS file_bytes,
        (SELECT coalesce(sum(line_bytes), 0) FROM appended_lines WHERE file_path = log_appends.file_path) AS reached
    FROM log_appends
    GROUP BY file_path
)
SELECT
    path_md5, seek_bytes AS previous_bytes, greatest(seek_bytes, reached)::BIGINT AS seek_bytes,
    (file_bytes - reached)::BIGINT AS waiting_bytes
FROM file_seeks FULL JOIN files USING (path_md5)
