SELECT aid, report_date, count(*) AS pv, count(DISTINCT visitor) AS uv FROM log_events GROUP BY aid, report_date
