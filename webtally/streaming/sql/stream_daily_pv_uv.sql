SELECT
    aid, report_date, count(*) FILTER (NOT is_late) AS pv, count(DISTINCT visitor) FILTER (NOT is_late) AS uv,
    count(*) FILTER (is_late) AS late_rows
FROM (SELECT *, written_at >= report_date + INTERVAL 1 DAY + INTERVAL 3 MINUTE AS is_late FROM log_events)
GROUP BY aid, report_date
