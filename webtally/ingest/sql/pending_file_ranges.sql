SELECT
    file_path, folder_day, start_byte, end_byte,
    CASE
        WHEN seek_bytes IS NULL THEN 'new'
        WHEN end_byte > seek_bytes THEN 'grown'
        WHEN end_byte = seek_bytes THEN 'done'
        ELSE 'shrunk'
    END AS status,
    greatest(end_byte - start_byte, 0) AS pending_bytes
FROM file_ranges
