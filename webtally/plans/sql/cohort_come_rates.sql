SELECT
    aid, reg_date, count(*) AS cohort_size,
    CASE WHEN days_over > 3 THEN count(*) FILTER (3 IN ages) END AS come3,
    CASE WHEN days_over > 5 THEN count(*) FILTER (5 IN ages) END AS come5,
    CASE WHEN days_over > 7 THEN count(*) FILTER (7 IN ages) END AS come7,
    come3 / cohort_size AS rate3, come5 / cohort_size AS rate5, come7 / cohort_size AS rate7
FROM (SELECT *, (SELECT today FROM progress) - reg_date AS days_over FROM newcomer_ages)
GROUP BY aid, reg_date, days_over
