WITH views AS (
    SELECT *, min(event_ms) FILTER (event_type = 'view') OVER (PARTITION BY aid, uid) AS view_ms FROM user_events
),
signups AS (
    SELECT
        *,
        min(event_ms) FILTER (event_type = 'register' AND event_ms > view_ms) OVER (PARTITION BY aid, uid) AS signup_ms
    FROM views
    WHERE event_ms <= view_ms + 604800000
),
users AS (
    SELECT aid, uid, view_ms, signup_ms, min(event_ms) FILTER (event_type = 'pay' AND event_ms > signup_ms) AS pay_ms
    FROM signups
    GROUP BY ALL
)
SELECT
    aid, count(*) AS viewed, count(signup_ms) AS registered, count(pay_ms) AS paid,
    median(signup_ms - view_ms) AS median_ms_to_register
FROM users
GROUP BY aid
