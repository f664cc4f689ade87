WITH recounted AS (
    SELECT counter_key, family, count(*) AS log_hits
    FROM (
        SELECT unnest([visitor_key, retention_key]) AS counter_key, unnest(['uv2', 'come']) AS family
        FROM log_events
        WHERE key_ms < (SELECT start_ms FROM progress)
    )
    WHERE counter_key IS NOT NULL
    GROUP BY counter_key, family
)
SELECT
    counter_key, family, hits AS stored_hits, log_hits,
    CASE
        WHEN hits IS NULL THEN 'missing'
        WHEN log_hits IS NULL THEN 'orphan'
        WHEN hits = log_hits THEN 'equal'
        ELSE 'differs'
    END AS status
FROM seen_counters FULL JOIN recounted USING (counter_key)
