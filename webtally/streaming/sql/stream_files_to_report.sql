SELECT
    try_cast(aid AS BIGINT) AS aid, epoch_ms(try_cast(time_ms AS BIGINT))::DATE AS report_date,
    count(DISTINCT (log_ms, uid[1:8])) AS pv, count(DISTINCT uid) AS uv
FROM parsed_lines
WHERE source = 'log_appends' AND reason IS NULL
    AND regexp_full_match(time_ms, '[0-9]{1,13}') AND regexp_full_match(aid, '[1-9][0-9]{0,17}')
GROUP BY ALL
