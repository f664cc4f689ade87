SELECT
    aid,
    (SELECT strftime(epoch_ms(start_ms), '%Y%m%d%H%M%S%g') FROM progress) AS slice_start,
    (SELECT strftime(epoch_ms(end_ms), '%Y%m%d%H%M%S%g') FROM progress) AS slice_end,
    (SELECT end_ms - start_ms >= 60000 FROM progress) AS will_run,
    count(*) FILTER (state = 'done') AS done_rows, count(*) FILTER (state = 'ready') AS ready_rows,
    count(*) FILTER (state = 'held') AS held_rows
FROM (
    SELECT
        aid,
        CASE
            WHEN key_ms < (SELECT start_ms FROM progress) THEN 'done'
            WHEN key_ms < (SELECT end_ms FROM progress WHERE end_ms - start_ms >= 60000) THEN 'ready'
            ELSE 'held'
        END AS state
    FROM records
    WHERE key_ms IS NOT NULL
)
GROUP BY aid
