SELECT counter_key, report_date, count(*) AS hits
FROM (
    SELECT unnest([visitor_key, retention_key]) AS counter_key, report_date
    FROM log_events
    WHERE key_ms < (SELECT start_ms FROM progress)
)
WHERE counter_key IS NOT NULL
GROUP BY counter_key, report_date
