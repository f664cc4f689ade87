SELECT
    period_kind, date_trunc(period_kind, report_date)::DATE AS period_start, aid,
    count(*) AS pv, count(DISTINCT visitor) AS uv, count(DISTINCT (visitor, report_date)) AS visitor_days,
    count(DISTINCT report_date)::INT AS active_days
FROM (SELECT *, unnest(['week', 'month']) AS period_kind FROM log_events)
GROUP BY ALL
