WITH raised AS (
    SELECT counter_key, count(*) AS added
    FROM (SELECT unnest([visitor_key, retention_key]) AS counter_key FROM slice_events)
    WHERE counter_key IS NOT NULL
    GROUP BY counter_key
)
SELECT
    counter_key, coalesce(stored.hits, 0) + coalesce(raised.added, 0) AS hits, coalesce(raised.added, 0) AS added,
    stored.hits IS NULL AS is_new
FROM seen_counters AS stored FULL JOIN raised USING (counter_key)
