WITH first_visits AS (
    SELECT * FROM slice_events
    WHERE uid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid, report_date ORDER BY row_key) = 1
),
logged AS (
    SELECT uid, arg_max(report_date, row_key) AS reg_date FROM slice_events WHERE event_type = 'register' GROUP BY uid
),
aged AS (
    SELECT report_aid, report_date, report_date - coalesce(logged.reg_date, profiles.reg_date) AS age
    FROM first_visits LEFT JOIN logged USING (uid) LEFT JOIN profiles USING (uid)
    WHERE report_aid IS NOT NULL AND retention_key NOT IN (SELECT counter_key FROM seen_counters)
)
SELECT
    aid, report_date, sum(coalesce(come3, 0))::BIGINT AS come3, sum(coalesce(come5, 0))::BIGINT AS come5,
    sum(coalesce(come7, 0))::BIGINT AS come7
FROM (
    SELECT aid, report_date, come3, come5, come7 FROM come_report
    UNION ALL
    SELECT report_aid, report_date, (age = 3)::INT, (age = 5)::INT, (age = 7)::INT FROM aged
)
GROUP BY aid, report_date
