SELECT
    uid, arg_max(aid, row_key) AS aid, arg_max(tid, row_key) AS tid, arg_max(reg_time, row_key) AS reg_time,
    count(*) FILTER (is_logged) AS registrations
FROM (
    SELECT uid, aid, tid, reg_time, '' AS row_key, false AS is_logged FROM user_profiles
    UNION ALL
    SELECT uid, aid, tid, event_time, row_key, true FROM registrations
)
GROUP BY uid
