WITH members AS (
    SELECT aid, uid, list(DISTINCT report_date) AS days, count(*) OVER (PARTITION BY aid) AS users
    FROM user_events
    WHERE aid IS NOT NULL
    GROUP BY aid, uid
)
SELECT
    a.aid AS aid_a, b.aid AS aid_b, a.users AS users_a, b.users AS users_b, count(*) AS shared_users,
    count(*) / (a.users + b.users - count(*)) AS jaccard,
    sum(len(list_intersect(a.days, b.days)))::BIGINT AS shared_user_days
FROM members AS a JOIN members AS b ON a.uid = b.uid AND a.aid < b.aid
GROUP BY a.aid, b.aid, a.users, b.users
