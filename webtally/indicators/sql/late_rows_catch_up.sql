WITH missed AS (
    SELECT
        log_events.*,
        visitor_key NOT IN (SELECT counter_key FROM seen_counters) AS is_new_visitor,
        CASE WHEN row_number() OVER (PARTITION BY uid, report_date ORDER BY row_key) = 1
            AND retention_key NOT IN (SELECT counter_key FROM seen_counters) THEN report_date - reg_date END AS age
    FROM log_events LEFT JOIN profiles USING (uid)
    WHERE key_ms < (SELECT start_ms FROM progress)
        AND epoch_us(written_at) // 1000 >= (floor(key_ms / 60000) + 1) * 60000 + 180000
),
added AS (
    SELECT
        report_aid AS aid, report_date,
        count(*) AS pv_added, count(DISTINCT visitor_key) FILTER (is_new_visitor) AS uv_added,
        count(*) FILTER (age = 3) AS new3, count(*) FILTER (age = 5) AS new5, count(*) FILTER (age = 7) AS new7
    FROM missed
    WHERE report_aid IS NOT NULL
    GROUP BY report_aid, report_date
)
SELECT
    aid, report_date, pv_added, uv_added, coalesce(pv, 0) + pv_added AS pv, coalesce(uv, 0) + uv_added AS uv,
    coalesce(come3, 0) + new3 AS come3, coalesce(come5, 0) + new5 AS come5, coalesce(come7, 0) + new7 AS come7
FROM added LEFT JOIN common_report USING (aid, report_date) LEFT JOIN come_report USING (aid, report_date)
