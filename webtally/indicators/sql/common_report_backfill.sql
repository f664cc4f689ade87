WITH recounted AS (
    SELECT report_aid AS aid, report_date, count(*) AS pv, count(DISTINCT visitor) AS uv
    FROM log_events
    WHERE report_aid IS NOT NULL AND report_date >= DATE '2024-02-15'
    GROUP BY report_aid, report_date
)
SELECT
    aid, report_date, coalesce(recounted.pv, stored.pv) AS pv, coalesce(recounted.uv, stored.uv) AS uv,
    CASE WHEN recounted.aid IS NULL THEN 'kept' WHEN stored.aid IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
FROM common_report AS stored FULL JOIN recounted USING (aid, report_date)
