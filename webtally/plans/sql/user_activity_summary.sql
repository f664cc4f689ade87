WITH activity AS (
    SELECT *, report_date - (dense_rank() OVER (PARTITION BY uid ORDER BY report_date))::INT AS streak_id
    FROM user_events
    WHERE report_date <= (SELECT today FROM progress)
),
users AS (
    SELECT
        uid, bool_or(event_type = 'register') AS has_registered, count(*) AS pv, count(DISTINCT aid) AS apps,
        count(DISTINCT report_date) AS active_days, max(streak) AS longest_streak,
        min(report_date) AS first_date, max(report_date) AS last_date,
        first(aid ORDER BY app_pv DESC, aid) FILTER (aid IS NOT NULL) AS main_aid
    FROM (
        SELECT
            *, count(DISTINCT report_date) OVER (PARTITION BY uid, streak_id) AS streak,
            count(*) OVER (PARTITION BY uid, aid) AS app_pv
        FROM activity
    )
    GROUP BY uid
)
SELECT
    uid, user_profiles.uid IS NOT NULL OR has_registered IS TRUE AS registered, coalesce(pv, 0) AS pv,
    coalesce(apps, 0)::INT AS apps, coalesce(active_days, 0)::INT AS active_days,
    coalesce(longest_streak, 0)::INT AS longest_streak, first_date, last_date, main_aid,
    CASE
        WHEN last_date IS NULL THEN 'absent'
        WHEN last_date > (SELECT today - 7 FROM progress) THEN 'active'
        ELSE 'dormant'
    END AS status
FROM users FULL JOIN user_profiles USING (uid)
