WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY report_date ORDER BY uv DESC, pv DESC, aid)::INT AS place,
        pv / sum(pv) OVER (PARTITION BY report_date) AS pv_share
    FROM (
        SELECT aid, report_date, count(*) AS pv, count(DISTINCT visitor) AS uv
        FROM log_events
        WHERE aid IS NOT NULL
        GROUP BY aid, report_date
    )
)
SELECT
    this.report_date, this.place, this.aid, this.pv, this.uv, this.pv_share,
    this.uv - coalesce(previous.uv, 0) AS uv_change, previous.place AS previous_place
FROM ranked AS this
    LEFT JOIN ranked AS previous ON previous.aid = this.aid AND previous.report_date = this.report_date - 1
WHERE this.place <= 10
