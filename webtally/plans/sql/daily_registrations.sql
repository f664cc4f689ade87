WITH days AS (
    SELECT
        aid, report_date, count(*) AS registrations, count(DISTINCT uid) AS users,
        count(*) FILTER (is_new) AS new_users
    FROM (
        SELECT
            *,
            row_number() OVER (PARTITION BY uid ORDER BY event_ms, row_key) = 1
                AND uid NOT IN (SELECT uid FROM user_profiles) AS is_new
        FROM registrations
    )
    GROUP BY aid, report_date
)
SELECT *, (sum(new_users) OVER (PARTITION BY aid ORDER BY report_date))::BIGINT AS total_new_users FROM days
