WITH folders AS (
    SELECT
        folder_day, count(DISTINCT file_path) AS file_count, count(*) AS line_count,
        count(*) FILTER (reason IS NULL) AS valid_count,
        count(*) FILTER (reason IS NULL AND epoch_ms(log_ms)::DATE < folder_day) AS late_count,
        max(log_ms) FILTER (reason IS NULL) AS newest_ms
    FROM parsed_lines
    WHERE source = 'log_lines' AND folder_day IS NOT NULL
    GROUP BY folder_day
)
SELECT *, max(newest_ms) OVER (ORDER BY folder_day) AS progress_ms, folder_day = max(folder_day) OVER () AS is_newest
FROM folders
