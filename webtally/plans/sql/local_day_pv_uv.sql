SELECT
    zone_name, aid, local_time::DATE AS local_date, count(*) AS pv, count(DISTINCT visitor) AS uv,
    strftime(arg_min(local_time, event_ms), '%Y-%m-%dT%H:%M:%S.%g') AS first_time
FROM (
    SELECT *, timezone(zone_name, timezone('UTC', epoch_ms(event_ms))) AS local_time
    FROM (SELECT *, unnest(['Asia/Shanghai', 'America/New_York']) AS zone_name FROM log_events)
)
GROUP BY ALL
