SELECT
    wait_minutes, aid, report_date, count(*) FILTER (NOT is_lost) AS pv_counted, count(*) FILTER (is_lost) AS pv_lost,
    count(DISTINCT visitor) FILTER (NOT is_lost) AS uv_counted, count(DISTINCT visitor) - uv_counted AS uv_lost
FROM (
    SELECT *, written_at >= date_trunc('minute', epoch_ms(key_ms)) + to_minutes(1 + wait_minutes) AS is_lost
    FROM (SELECT *, unnest([3, 30, 180]) AS wait_minutes FROM log_events WHERE key_ms IS NOT NULL)
)
GROUP BY wait_minutes, aid, report_date
