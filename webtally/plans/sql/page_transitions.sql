WITH page_views AS (
    SELECT *, nullif([cell.cell_value FOR cell IN more_cells IF cell.cell_name = 'page'][1], '') AS page
    FROM user_events
    WHERE event_type = 'view' AND page IS NOT NULL
),
steps AS (
    SELECT aid, uid, page, if(lead(event_ms) OVER later - event_ms <= 1800000, lead(page) OVER later, NULL) AS next_page
    FROM page_views
    WINDOW later AS (PARTITION BY aid, uid ORDER BY event_ms, row_key)
)
SELECT
    aid, page, next_page, count(*) AS views, count(DISTINCT uid) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY aid, page) AS share
FROM steps
GROUP BY aid, page, next_page
