SELECT
    report_date, ['aid_type', 'aid', 'type', 'all'][grouping(aid, event_type) + 1] AS breakdown, aid, event_type,
    count(*) AS pv, count(DISTINCT visitor) AS uv
FROM log_events
GROUP BY report_date, CUBE (aid, event_type)
