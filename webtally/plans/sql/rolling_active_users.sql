WITH visits AS (SELECT DISTINCT aid, uid, report_date FROM user_events)
SELECT
    days.aid, days.report_date,
    count(DISTINCT uid) FILTER (visits.report_date = days.report_date) AS users_1d,
    count(DISTINCT uid) FILTER (visits.report_date > days.report_date - 7) AS users_7d,
    count(DISTINCT uid) AS users_30d, users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT aid, report_date FROM visits) AS days
    JOIN visits ON visits.aid IS NOT DISTINCT FROM days.aid
        AND visits.report_date BETWEEN days.report_date - 29 AND days.report_date
GROUP BY days.aid, days.report_date
