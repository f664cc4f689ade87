WITH recounted AS (
    SELECT report_aid AS aid, report_date, count(*) AS pv, count(DISTINCT visitor) AS uv
    FROM log_events
    WHERE report_aid IS NOT NULL AND key_ms < (SELECT start_ms FROM progress)
    GROUP BY report_aid, report_date
)
SELECT
    aid, report_date, coalesce(stored.pv, 0)::BIGINT AS stored_pv, coalesce(stored.uv, 0)::BIGINT AS stored_uv,
    coalesce(recounted.pv, 0) AS log_pv, coalesce(recounted.uv, 0) AS log_uv,
    CASE
        WHEN stored.aid IS NULL THEN 'missing'
        WHEN recounted.aid IS NULL THEN 'no_log'
        WHEN stored_pv = log_pv AND stored_uv = log_uv THEN 'equal'
        WHEN stored_pv > log_pv OR stored_uv > log_uv THEN 'over'
        ELSE 'under'
    END AS status
FROM common_report AS stored FULL JOIN recounted USING (aid, report_date)
WHERE report_date >= DATE '2024-02-15'
