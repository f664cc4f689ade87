SELECT
    uid, (count(from_key) OVER versions)::INT AS version_no,
    last_value(aid IGNORE NULLS) OVER versions AS aid, last_value(tid IGNORE NULLS) OVER versions AS tid,
    reg_time, from_key, lead(from_key) OVER versions AS until_key, until_key IS NULL AS is_current
FROM (
    SELECT uid, aid, tid, reg_time, NULL AS from_key FROM user_profiles
    UNION ALL
    SELECT uid, aid, tid, event_time, row_key FROM registrations
)
WINDOW versions AS (PARTITION BY uid ORDER BY from_key NULLS FIRST)
