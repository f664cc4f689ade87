WITH first_visits AS (
    SELECT
        *,
        arg_max(report_date, (key_ms // 60000, row_key)) FILTER (event_type = 'register')
            OVER (PARTITION BY uid ORDER BY key_ms // 60000) AS logged_date
    FROM user_events
    WHERE key_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uid, report_date ORDER BY key_ms // 60000, row_key) = 1
),
imported AS (
    SELECT
        uid, reg_date,
        EXISTS (
            FROM registrations WHERE uid = profiles.uid AND event_time = profiles.reg_time AND key_ms IS NOT NULL
        ) AS is_logged
    FROM profiles
),
recounted AS (
    SELECT
        aid, report_date, count(*) FILTER (is_unknown) AS leeway,
        count(*) FILTER (age = 3) AS new3, count(*) FILTER (age = 5) AS new5, count(*) FILTER (age = 7) AS new7
    FROM (
        SELECT
            report_aid AS aid, report_date, logged_date IS NULL AND is_logged AS is_unknown,
            report_date - coalesce(logged_date, if(is_logged, NULL, reg_date)) AS age
        FROM first_visits LEFT JOIN imported USING (uid)
        WHERE report_aid IS NOT NULL AND report_date >= DATE '2024-02-15'
    )
    GROUP BY aid, report_date
)
SELECT
    aid, report_date,
    least(greatest(come3, new3), new3 + leeway) AS come3,
    least(greatest(come5, new5), new5 + leeway) AS come5,
    least(greatest(come7, new7), new7 + leeway) AS come7,
    CASE WHEN come_report.aid IS NULL THEN 'inserted' WHEN leeway > 0 THEN 'uncertain' ELSE 'replaced' END AS origin
FROM recounted LEFT JOIN come_report USING (aid, report_date)
UNION ALL
SELECT aid, report_date, come3, come5, come7, 'kept' FROM come_report ANTI JOIN recounted USING (aid, report_date)
