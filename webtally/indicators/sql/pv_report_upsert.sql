SELECT aid, report_date, pv_added, coalesce(pv, 0) + pv_added AS pv, coalesce(uv, 0)::BIGINT AS uv
FROM (
    SELECT report_aid AS aid, report_date, count(*) AS pv_added
    FROM slice_events
    WHERE report_aid IS NOT NULL
    GROUP BY report_aid, report_date
) LEFT JOIN common_report USING (aid, report_date)
