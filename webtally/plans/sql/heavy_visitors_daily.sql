WITH user_days AS (
    SELECT
        report_date, uid, count(*) AS pv, count(DISTINCT aid) AS apps, count(DISTINCT tid) AS devices,
        count(DISTINCT ip) AS addresses, max(minute_pv) AS peak_minute_pv
    FROM (SELECT *, count(*) OVER (PARTITION BY uid, event_ms // 60000) AS minute_pv FROM user_events)
    GROUP BY report_date, uid
)
SELECT
    report_date, row_number() OVER (PARTITION BY report_date ORDER BY pv DESC, uid)::INT AS place, uid, pv,
    pv / sum(pv) OVER (PARTITION BY report_date) AS pv_share, apps, devices, addresses, peak_minute_pv
FROM user_days
QUALIFY place <= 20
