WITH logged AS (
    SELECT
        uid, arg_max(aid, row_key) AS log_aid, arg_max(tid, row_key) AS log_tid,
        arg_max(event_time, row_key) AS log_reg_time
    FROM registrations
    WHERE key_ms < (SELECT start_ms FROM progress)
    GROUP BY uid
)
SELECT
    uid, aid AS stored_aid, tid AS stored_tid, reg_time AS stored_reg_time, log_aid, log_tid, log_reg_time,
    CASE
        WHEN user_profiles.uid IS NULL THEN 'missing'
        WHEN logged.uid IS NULL THEN 'no_log'
        WHEN coalesce(log_aid, aid) IS NOT DISTINCT FROM aid AND coalesce(log_tid, tid) IS NOT DISTINCT FROM tid
            AND log_reg_time = reg_time THEN 'equal'
        ELSE 'differs'
    END AS status
FROM user_profiles FULL JOIN logged USING (uid)
