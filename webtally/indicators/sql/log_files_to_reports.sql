WITH merged AS (
    SELECT
        log_ms,
        arg_max(time_ms, (file_path, byte_offset)) AS time_ms,
        arg_max(aid, (file_path, byte_offset)) AS aid,
        arg_max(uid, (file_path, byte_offset)) AS uid
    FROM valid_lines
    WHERE folder_day IS NOT NULL
    GROUP BY log_ms, uid[1:8]
)
SELECT
    try_cast(aid AS BIGINT) AS aid, epoch_ms(try_cast(time_ms AS BIGINT))::DATE AS report_date,
    count(*) AS pv, count(DISTINCT uid) AS uv
FROM merged
WHERE log_ms < (SELECT max(log_ms) - 180000 FROM merged)
    AND regexp_full_match(time_ms, '[0-9]{1,13}') AND regexp_full_match(aid, '[1-9][0-9]{0,17}')
GROUP BY ALL
