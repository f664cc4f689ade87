WITH first_visits AS (
    SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY uid, report_date ORDER BY row_key) = 1
),
logged AS (SELECT uid, arg_max(report_date, row_key) AS reg_date FROM registrations GROUP BY uid),
aged AS (
    SELECT first_visits.aid, report_date, report_date - coalesce(logged.reg_date, profiles.reg_date) AS age
    FROM first_visits LEFT JOIN logged USING (uid) LEFT JOIN profiles USING (uid)
)
SELECT
    aid, report_date, count(*) AS users,
    count(*) FILTER (age = 3) AS come3, count(*) FILTER (age = 5) AS come5, count(*) FILTER (age = 7) AS come7
FROM aged
GROUP BY aid, report_date
