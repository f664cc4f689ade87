SELECT report_date, aid, uid, row_key, event_ms, event_type
FROM log_events
QUALIFY row_number() OVER (PARTITION BY report_date, aid, uid ORDER BY written_at, row_key) = 1
