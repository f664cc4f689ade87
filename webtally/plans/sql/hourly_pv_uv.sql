WITH hours AS (
    SELECT
        aid, report_date, hour(epoch_ms(event_ms))::INT AS hour_of_day, count(*) AS pv, count(DISTINCT visitor) AS uv,
        count(DISTINCT visitor) FILTER (event_ms = first_ms) AS first_seen
    FROM (SELECT *, min(event_ms) OVER (PARTITION BY aid, report_date, uid) AS first_ms FROM log_events)
    GROUP BY ALL
)
SELECT *, (sum(pv) OVER so_far)::BIGINT AS pv_so_far, (sum(first_seen) OVER so_far)::BIGINT AS uv_so_far
FROM hours
WINDOW so_far AS (PARTITION BY aid, report_date ORDER BY hour_of_day)
