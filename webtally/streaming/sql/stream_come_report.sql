WITH first_visits AS (
    SELECT
        *,
        last_value(if(event_type = 'register', report_date, NULL) IGNORE NULLS)
            OVER (PARTITION BY uid ORDER BY written_at, row_key) AS logged_date
    FROM user_events
    QUALIFY row_number() OVER (PARTITION BY uid, report_date ORDER BY written_at, row_key) = 1
),
aged AS (
    SELECT first_visits.aid, report_date, report_date - coalesce(logged_date, reg_date) AS age
    FROM first_visits LEFT JOIN profiles USING (uid)
)
SELECT
    aid, report_date,
    count(*) FILTER (age = 3) AS come3, count(*) FILTER (age = 5) AS come5, count(*) FILTER (age = 7) AS come7
FROM aged
GROUP BY aid, report_date
