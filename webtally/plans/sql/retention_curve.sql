WITH users AS (
    SELECT *, (SELECT today FROM progress) - reg_date AS days_over, unnest(range(1, 29))::INT AS day_no
    FROM newcomer_ages
)
SELECT
    aid, day_no, count(*) AS eligible, count(*) FILTER (day_no IN ages) AS came_on_day,
    count(*) FILTER (list_max(list_filter(ages, lambda age: age < days_over)) >= day_no) AS came_since,
    came_on_day / eligible AS rate
FROM users
WHERE day_no < days_over
GROUP BY aid, day_no
