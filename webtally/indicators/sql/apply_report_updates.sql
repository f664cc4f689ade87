WITH counters AS (
    SELECT aid, report_date, counter_name, coalesce(counter_value, stored_value) AS total, applied
    FROM stored_counters FULL JOIN stated_counters USING (aid, report_date, counter_name)
    UNION ALL BY NAME
    SELECT aid, report_date FROM common_report FULL JOIN come_report USING (aid, report_date)
)
SELECT
    aid, report_date,
    coalesce(max(total) FILTER (counter_name = 'pv'), 0) AS pv,
    coalesce(max(total) FILTER (counter_name = 'uv'), 0) AS uv,
    coalesce(max(total) FILTER (counter_name = 'come3'), 0) AS come3,
    coalesce(max(total) FILTER (counter_name = 'come5'), 0) AS come5,
    coalesce(max(total) FILTER (counter_name = 'come7'), 0) AS come7,
    coalesce(sum(applied), 0)::BIGINT AS applied
FROM counters
GROUP BY aid, report_date
