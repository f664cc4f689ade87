WITH page_views AS (
    SELECT
        aid, list_filter(more_cells, lambda cell: cell.cell_name = 'page')[1].cell_value AS page,
        count(*) AS pv, count(DISTINCT visitor) AS uv
    FROM log_events
    WHERE event_type = 'view'
    GROUP BY ALL
)
SELECT
    aid, row_number() OVER (PARTITION BY aid ORDER BY pv DESC, page)::INT AS place, page, pv, uv,
    pv / sum(pv) OVER (PARTITION BY aid) AS pv_share
FROM page_views
WHERE page <> ''
QUALIFY place <= 20
