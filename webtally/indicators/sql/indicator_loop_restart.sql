WITH sliced AS (
    SELECT *, key_ms - (key_ms - (SELECT start_ms FROM progress)) % 604800000 AS slice_ms
    FROM slice_events
    WHERE report_aid IS NOT NULL AND slice_ms + 60000 <= (SELECT end_ms FROM progress)
)
SELECT
    strftime(epoch_ms(slice_ms), '%Y%m%d%H%M%S%g') AS slice_start, report_aid AS aid, report_date,
    count(*) AS pv_added,
    count(DISTINCT visitor_key) FILTER (slice_ms = first_slice_ms AND counter_key IS NULL) AS uv_added
FROM (SELECT *, min(slice_ms) OVER (PARTITION BY visitor_key) AS first_slice_ms FROM sliced)
    LEFT JOIN seen_counters ON counter_key = visitor_key
GROUP BY slice_ms, report_aid, report_date
