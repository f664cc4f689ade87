WITH visits AS (
    SELECT *, lag(report_date) OVER (PARTITION BY aid, uid ORDER BY report_date) AS last_visit
    FROM (SELECT DISTINCT aid, uid, report_date FROM user_events)
),
kinds AS (
    SELECT
        aid, report_date,
        CASE
            WHEN last_visit = report_date - 1 THEN 'continuing'
            WHEN last_visit IS NOT NULL OR reg_date < report_date THEN 'returning'
            ELSE 'new'
        END AS kind
    FROM visits LEFT JOIN profiles USING (aid, uid)
)
SELECT
    aid, report_date, count(*) AS users, count(*) FILTER (kind = 'new') AS new_users,
    count(*) FILTER (kind = 'continuing') AS continuing_users, count(*) FILTER (kind = 'returning') AS returning_users
FROM kinds
GROUP BY aid, report_date
