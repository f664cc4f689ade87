SELECT
    row_key, event_time AS dt_time, event_time[:10] AS dt_date, event_time[12:] AS dt_clock,
    event_type, aid, uid, tid, ip, 0::BIGINT AS render
FROM log_events
