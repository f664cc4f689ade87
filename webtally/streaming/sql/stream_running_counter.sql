SELECT
    row_key, visitor_key AS counter_key,
    coalesce(hits, 0) + row_number() OVER (PARTITION BY visitor_key ORDER BY written_at, row_key) AS render
FROM log_events LEFT JOIN seen_counters ON seen_counters.counter_key = visitor_key
WHERE key_ms >= (SELECT start_ms FROM progress)
