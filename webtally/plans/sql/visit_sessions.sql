WITH paused AS (
    SELECT *, event_ms - lag(event_ms) OVER (PARTITION BY aid, uid ORDER BY event_ms, row_key) AS pause_ms
    FROM user_events
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY aid, uid ORDER BY event_ms, row_key) AS breaks
    FROM paused
)
SELECT
    aid, uid, (breaks + 1)::INT AS visit_no, min(event_ms) AS start_ms, max(event_ms) AS end_ms, count(*) AS pv,
    first(event_type ORDER BY event_ms, row_key) AS entry_type, last(event_type ORDER BY event_ms, row_key) AS exit_type
FROM numbered
GROUP BY aid, uid, breaks
