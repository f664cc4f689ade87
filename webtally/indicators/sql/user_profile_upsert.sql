SELECT uid, arg_max(aid, row_key) AS aid, arg_max(tid, row_key) AS tid, arg_max(reg_time, row_key) AS reg_time
FROM (
    SELECT uid, aid, tid, reg_time, '' AS row_key FROM user_profiles
    UNION ALL
    SELECT uid, aid, tid, event_time, row_key FROM slice_events WHERE event_type = 'register' AND uid IS NOT NULL
)
GROUP BY uid
