WITH done AS (
    SELECT * FROM log_events WHERE report_aid IS NOT NULL AND key_ms < (SELECT start_ms FROM progress)
),
recounted AS (
    SELECT report_aid AS aid, report_date, count(*) AS pv, count(DISTINCT visitor_key) AS uv
    FROM done
    WHERE report_date >= DATE '2024-02-15'
    GROUP BY report_aid, report_date
),
amounts AS (
    SELECT aid, report_date, pv AS views, uv AS visitors, true AS is_repaired FROM recounted
    UNION ALL
    SELECT aid, report_date, pv, uv, true FROM common_report ANTI JOIN recounted USING (aid, report_date)
    UNION ALL
    SELECT
        report_aid, report_date, count(*),
        count(DISTINCT visitor_key) FILTER (visitor_key NOT IN (SELECT visitor_key FROM done)), false
    FROM slice_events
    WHERE report_aid IS NOT NULL
    GROUP BY report_aid, report_date
)
SELECT
    aid, report_date,
    coalesce(sum(views) FILTER (is_repaired), 0)::BIGINT AS repaired_pv,
    coalesce(sum(visitors) FILTER (is_repaired), 0)::BIGINT AS repaired_uv,
    coalesce(sum(views), 0)::BIGINT AS pv,
    coalesce(sum(visitors), 0)::BIGINT AS uv
FROM amounts
GROUP BY aid, report_date
