SELECT
    indicator_name, aid, report_date,
    list_position(['registrations', 'errors', 'payers', 'addresses'], indicator_name) AS run_order, indicator_value
FROM (
    SELECT
        aid, report_date,
        count(*) FILTER (event_type = 'register') AS registrations, count(*) FILTER (event_type = 'error') AS errors,
        count(DISTINCT uid) FILTER (event_type = 'pay') AS payers, count(DISTINCT ip) AS addresses
    FROM slice_events
    GROUP BY aid, report_date
) UNPIVOT (indicator_value FOR indicator_name IN (registrations, errors, payers, addresses))
WHERE indicator_value > 0
