SELECT aid, window_start_ms, count(*) AS pv, count(DISTINCT visitor) AS uv
FROM (
    SELECT *, (key_ms // 60000 - unnest(range(5))) * 60000 AS window_start_ms
    FROM records
    WHERE written_at < date_trunc('minute', epoch_ms(key_ms)) + INTERVAL 4 MINUTE
)
GROUP BY aid, window_start_ms
