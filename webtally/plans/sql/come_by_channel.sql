SELECT
    channel, date_trunc('week', reg_date)::DATE AS week_start, count(*) AS users,
    count(*) FILTER (3 IN ages) AS come3, count(*) FILTER (5 IN ages) AS come5, count(*) FILTER (7 IN ages) AS come7,
    count(*) FILTER (list_has_all(ages, [3, 5, 7])) AS come_all, come7 / users AS rate7
FROM (
    SELECT *, nullif(list_filter(more_cells, lambda cell: cell.cell_name = 'channel')[1].cell_value, '') AS channel
    FROM newcomer_ages
)
WHERE reg_date + 7 < (SELECT today FROM progress)
GROUP BY channel, week_start
