SELECT aid, report_date, sum(coalesce(pv, 0))::BIGINT AS pv, sum(coalesce(uv, 0))::BIGINT AS uv
FROM (
    SELECT aid, report_date, pv, uv FROM common_report
    UNION ALL
    SELECT report_aid, report_date, count(*), count(DISTINCT visitor_key) FILTER (counter_key IS NULL)
    FROM slice_events LEFT JOIN seen_counters ON counter_key = visitor_key
    WHERE report_aid IS NOT NULL
    GROUP BY report_aid, report_date
)
GROUP BY aid, report_date
