SELECT
    row_key, count(*) AS line_count, count(DISTINCT file_path) AS file_count,
    count(DISTINCT line_text) AS text_count, count(DISTINCT uid) AS uid_count,
    CASE WHEN uid_count > 1 THEN 'clash' WHEN text_count > 1 THEN 'overwrite' ELSE 'resend' END AS kind
FROM valid_lines
GROUP BY row_key
HAVING line_count > 1
