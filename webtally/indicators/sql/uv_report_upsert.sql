SELECT aid, report_date, uv_added, known_visitors, coalesce(uv, 0) + uv_added AS uv
FROM (
    SELECT
        report_aid AS aid, report_date, count(DISTINCT counter_key) AS known_visitors,
        count(DISTINCT visitor_key) - known_visitors AS uv_added
    FROM slice_events LEFT JOIN seen_counters ON counter_key = visitor_key
    WHERE report_aid IS NOT NULL
    GROUP BY report_aid, report_date
) LEFT JOIN common_report USING (aid, report_date)
WHERE uv_added > 0
