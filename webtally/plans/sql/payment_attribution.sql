WITH referrals AS (
    SELECT *, nullif([cell.cell_value FOR cell IN more_cells IF cell.cell_name = 'ref'][1], '') AS referrer
    FROM log_events
    WHERE event_type = 'view' AND referrer IS NOT NULL
),
originals AS (
    SELECT *, [cell.cell_value FOR cell IN more_cells IF cell.cell_name = 'amount'][1] AS amount
    FROM log_events
    WHERE event_type = 'pay'
    QUALIFY row_number() OVER (PARTITION BY time_ms, aid, uid, tid ORDER BY row_key) = 1
),
credited AS (
    SELECT
        aid, report_date, uid,
        if(regexp_full_match(amount, '[0-9]{1,9}(\.[0-9]{1,2})?'), try_cast(amount AS DECIMAL(15, 2)) * 100, NULL) AS cents,
        (
            SELECT arg_max(referrer, (event_ms, row_key)) FROM referrals
            WHERE aid = originals.aid AND uid = originals.uid
                AND originals.event_ms - event_ms BETWEEN 0 AND 168 * 3600000
        ) AS referrer
    FROM originals
)
SELECT
    aid, report_date, referrer, count(*) AS payments, count(DISTINCT uid) AS payers,
    coalesce(sum(cents), 0)::BIGINT AS revenue_cents, count(*) FILTER (cents IS NULL) AS unpriced
FROM credited
GROUP BY aid, report_date, referrer
