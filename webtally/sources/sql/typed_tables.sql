-- The exported tables with their times, days and keys worked out. Every other statement builds on these.
WITH records AS (
    SELECT
        row_key, written_at, more_cells, nullif(time_ms, '') AS time_ms, nullif(event_type, '') AS event_type,
        nullif(aid, '') AS aid, nullif(uid, '') AS uid, nullif(tid, '') AS tid, nullif(ip, '') AS ip,
        CASE WHEN regexp_full_match(substr(row_key, 4, 17), '[0-9]{17}')
            THEN epoch_ms(try_strptime(substr(row_key, 4, 17), '%Y%m%d%H%M%S%g')) END AS key_ms,
        CASE WHEN regexp_full_match(time_ms, '[0-9]{1,13}') THEN try_cast(time_ms AS BIGINT) END AS event_ms,
        epoch_ms(event_ms)::DATE AS report_date,
        strftime(epoch_ms(event_ms), '%Y-%m-%dT%H:%M:%S.%g') AS event_time,
        CASE WHEN regexp_full_match(aid, '[1-9][0-9]{0,17}') THEN try_cast(aid AS BIGINT) END AS report_aid,
        -- Null uids together are one visitor, so they need a value that count(DISTINCT ...) does not skip.
        coalesce(uid, '') AS visitor
    FROM log_rows
),
log_events AS (
    SELECT
        *,
        md5(concat_ws('|', report_date, coalesce(aid, 'null'), coalesce(uid, 'null'), 'uv2')) AS visitor_key,
        md5(report_date || '|' || uid || '|come') AS retention_key
    FROM records
    WHERE event_ms IS NOT NULL
),
user_events AS (SELECT * FROM log_events WHERE uid IS NOT NULL),
registrations AS (SELECT * FROM user_events WHERE event_type = 'register'),
profiles AS (
    SELECT *, try_cast(nullif(regexp_extract(reg_time, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), '') AS DATE) AS reg_date
    FROM user_profiles
),
newcomers AS (
    SELECT uid, aid, report_date AS reg_date, more_cells
    FROM registrations ANTI JOIN user_profiles USING (uid)
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY event_ms, row_key) = 1
),
newcomer_ages AS (
    SELECT *, (SELECT list(DISTINCT report_date - reg_date) FROM user_events WHERE uid = newcomers.uid) AS ages
    FROM newcomers
),
progress AS (
    SELECT
        max(epoch_us(offset_time) // 1000) FILTER (offset_name = 'indicator') AS start_ms,
        max(epoch_us(offset_time) // 1000) FILTER (offset_name = 'ingest') - 180000 AS end_ms,
        max(offset_time::DATE) FILTER (offset_name = 'ingest') AS today,
        max(offset_time::DATE) FILTER (offset_name = 'seek_day') AS seek_day
    FROM job_offsets
),
slice_events AS (
    SELECT * FROM log_events
    WHERE key_ms >= (SELECT start_ms FROM progress)
        AND key_ms < (SELECT end_ms FROM progress WHERE end_ms - start_ms >= 60000)
),
valid_statements AS (
    SELECT DISTINCT * REPLACE (try_cast(aid AS BIGINT) AS aid) FROM report_updates
    WHERE regexp_full_match(aid, '[1-9][0-9]{0,17}')
        AND counter_name IN ('pv', 'uv', 'come3', 'come5', 'come7') AND update_kind IN ('inc', 'set')
),
stored_counters AS (
    UNPIVOT (SELECT * FROM common_report FULL JOIN come_report USING (aid, report_date))
    ON pv, uv, come3, come5, come7 INTO NAME counter_name VALUE stored_value
),
stated_counters AS (
    SELECT
        aid, report_date, counter_name, count(*) AS applied,
        max(update_id) FILTER (later_sets = 0 AND update_kind = 'set') AS last_set_id,
        (sum(amount) FILTER (later_sets = 0) + if(last_set_id IS NULL, coalesce(max(stored_value), 0), 0))::BIGINT
            AS counter_value
    FROM (
        SELECT *, count(*) FILTER (update_kind = 'set') OVER (
            PARTITION BY aid, report_date, counter_name ORDER BY issued_at, update_id
            ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
        ) AS later_sets
        FROM valid_statements
    ) LEFT JOIN stored_counters USING (aid, report_date, counter_name)
    GROUP BY aid, report_date, counter_name
),
-- A blob cast to text spells unprintable bytes as \xNN, which makes line ends visible to string_split.
appended_pieces AS (
    SELECT file_path, unnest(pieces[:-2])::BLOB AS bytes, unnest(range(len(pieces) - 1)) AS line_no
    FROM (
        SELECT file_path, string_split(string_agg(payload::VARCHAR, '' ORDER BY block_no), '\x0A') AS pieces
        FROM log_appends GROUP BY file_path
    )
),
appended_lines AS (
    SELECT
        file_path,
        octet_length(bytes) + 1 AS line_bytes,
        (sum(line_bytes) OVER (PARTITION BY file_path ORDER BY line_no) - line_bytes)::BIGINT AS byte_offset,
        regexp_replace(decode(replace(bytes::VARCHAR, '?', '\x00')::BLOB, 'replace'), '\r$', '')
            .replace('?', chr(65533)).replace(chr(0), '?') AS line_text
    FROM appended_pieces
),
line_objects AS (
    SELECT *, CASE WHEN json_valid(line_text) THEN if(json_type(line_text) = 'OBJECT', line_text, NULL) END AS object
    FROM (
        SELECT DISTINCT 'log_lines' AS source, file_path, byte_offset, line_text FROM log_lines
        UNION ALL
        SELECT 'log_appends', file_path, byte_offset, line_text FROM appended_lines
    )
),
parsed_lines AS (
    SELECT
        *,
        try_cast(nullif(regexp_extract(file_path, '^([0-9]{4}-[0-9]{2}-[0-9]{2})/.*\.log$', 1), '') AS DATE)
            AS folder_day,
        CASE WHEN regexp_full_match(object ->> 'time', '[0-9]{1,13}') THEN try_cast(object ->> 'time' AS BIGINT) END
            AS log_ms,
        CASE WHEN json_type(object, 'data') = 'OBJECT' THEN json_extract(object, 'data') END AS data,
        data ->> 'time' AS time_ms, data ->> 'type' AS event_type, data ->> 'aid' AS aid,
        data ->> 'uid' AS uid, data ->> 'tid' AS tid, data ->> 'ip' AS ip,
        uid[1:2] || strftime(epoch_ms(log_ms), '|%Y%m%d%H%M%S%g|') || uid[3:8] AS row_key,
        CASE
            WHEN regexp_full_match(line_text, '[ \t]*') THEN 'blank'
            WHEN object IS NULL THEN 'not_object'
            WHEN log_ms IS NULL THEN 'bad_time'
            WHEN data IS NULL THEN 'no_data'
            WHEN uid IS NULL THEN 'no_uid'
            WHEN length(uid) < 8 THEN 'short_uid'
        END AS reason
    FROM line_objects
),
valid_lines AS (SELECT * FROM parsed_lines WHERE source = 'log_lines' AND reason IS NULL),
line_cells AS (
    SELECT valid_lines.*, member.key AS cell_name, member.value ->> '$' AS cell_value, member.type AS json_type
    FROM valid_lines, LATERAL json_each(data) AS member
),
file_ranges AS (
    SELECT
        file_path, seek_bytes, coalesce(seek_bytes, 0) AS start_byte, file_bytes AS end_byte,
        try_cast(nullif(regexp_extract(file_path, '^([0-9]{4}-[0-9]{2}-[0-9]{2})/.*\.log$', 1), '') AS DATE)
            AS folder_day
    FROM log_files LEFT JOIN file_seeks ON path_md5 = md5(file_path)
    WHERE folder_day >= (SELECT seek_day - 1 FROM progress)
)
