SELECT
    key_day, count(*) AS row_count, count(*) FILTER (event_ms IS NULL) AS bad_time,
    count(*) FILTER (report_aid IS NULL) AS bad_aid, count(*) FILTER (uid IS NULL) AS no_uid,
    count(event_ms) FILTER (report_date IS DISTINCT FROM key_day) AS other_day,
    count(event_ms) FILTER (uid IS NOT NULL AND attempt > 1) AS retries
FROM (
    SELECT
        *, epoch_ms(key_ms)::DATE AS key_day,
        row_number() OVER (PARTITION BY time_ms, event_type, aid, uid, tid ORDER BY row_key) AS attempt
    FROM records
)
GROUP BY key_day
