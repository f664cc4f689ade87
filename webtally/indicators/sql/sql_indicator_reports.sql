WITH sliced AS (
    SELECT *, (key_ms - (SELECT start_ms FROM progress)) // (7 * 86400000) AS slice_no
    FROM slice_events
    WHERE uid IS NOT NULL
),
first_visits AS (
    SELECT
        *,
        arg_max(report_date, (slice_no, row_key)) FILTER (event_type = 'register')
            OVER (PARTITION BY uid ORDER BY slice_no) AS logged_date
    FROM sliced
    QUALIFY row_number() OVER (PARTITION BY uid, report_date ORDER BY slice_no, row_key) = 1
),
counted AS (
    SELECT 'payers' AS indicator_name, aid, report_date, min(slice_no) AS slice_no
    FROM sliced
    WHERE event_type = 'pay'
    GROUP BY aid, report_date, uid
    UNION ALL
    SELECT 'come14', first_visits.aid, report_date, slice_no
    FROM first_visits LEFT JOIN profiles USING (uid)
    WHERE report_date - coalesce(logged_date, reg_date) = 14
)
SELECT indicator_name, aid, report_date, count(*) AS indicator_value, count(DISTINCT slice_no)::INT AS ticks
FROM counted
GROUP BY indicator_name, aid, report_date
