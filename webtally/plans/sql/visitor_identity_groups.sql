WITH RECURSIVE uses AS (
    SELECT uid, nullif(tid, '') AS tid
    FROM (SELECT uid, tid FROM log_rows UNION SELECT uid, tid FROM user_profiles)
    WHERE uid NOT IN ('', repeat('0', 32))
),
reachable AS (
    SELECT uid, uid AS member FROM uses
    UNION
    SELECT reachable.uid, other.uid
    FROM reachable JOIN uses ON uses.uid = member JOIN uses AS other ON other.tid = uses.tid
)
SELECT
    reachable.uid, min(member) AS group_uid, count(DISTINCT member) AS group_size, count(DISTINCT tid) AS group_devices
FROM reachable JOIN uses ON uses.uid = member
GROUP BY reachable.uid
