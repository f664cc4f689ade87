"""Page view (PV) and exact unique visitor (UV) aggregations. All null uids count as a single visitor.

Every plan first pre-aggregates events to one row per visitor, mostly on the map side. This limits skew: a hot user
shuffles one row per task, and a hot application is distributed across partitions by visitor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webtally.functions import clock
from webtally.functions.bits import bit_mask
from webtally.operators import records
from webtally.operators.counting import top_n_by_pv, calendar_periods, count_pv_uv
from webtally.session import materialize

APP_DAY_KEYS = ("aid", "report_date")


def aggregate_daily(df: DataFrame) -> DataFrame:
    return count_pv_uv(records.events(df), APP_DAY_KEYS)


def aggregate_daily_by_timezone(df: DataFrame, timezones: Sequence[str]) -> DataFrame:
    """Compute PV, UV and the local time of the first event per time zone, application and local date."""
    event_ms = F.col("event_ms")
    local_dates = [
        F.struct(
            F.lit(zone).alias("zone_name"),
            clock.day_of(clock.to_local_ms(event_ms, zone)).alias("local_date"),
        )
        for zone in timezones
    ]
    group_keys = ["zone_name", "aid", "local_date"]
    events = records.events(df).select(
        "aid", "uid", event_ms, F.inline(F.array(*local_dates))
    )
    visitors = events.groupBy(*group_keys, "uid").agg(
        F.count("*").alias("pv"), F.min(event_ms).alias("event_ms")
    )
    first_time = clock.format_iso_timestamp(
        clock.to_local_ms(F.min(event_ms), F.col("zone_name"))
    )
    return visitors.groupBy(*group_keys).agg(
        F.sum("pv").alias("pv"),
        F.count("*").alias("uv"),
        first_time.alias("first_time"),
    )


def aggregate_hourly(df: DataFrame) -> DataFrame:
    """Compute hourly PV and UV per application, with daily running totals. Hours without events are omitted.

    `first_seen` counts the visitors whose first event of the day falls in that hour.
    """
    events = records.events(df).withColumn("hour", clock.hour_of(F.col("event_ms")))
    views_by_hour = F.array(*[F.expr(f"count_if(hour = {hour})") for hour in range(24)])
    visitors = events.groupBy(*APP_DAY_KEYS, "uid").agg(
        views_by_hour.alias("views"), F.min("hour").alias("first_hour")
    )
    hourly_counts = (
        visitors.select(
            *APP_DAY_KEYS,
            "first_hour",
            F.posexplode("views").alias("hour_of_day", "pv"),
        )
        .filter(F.col("pv") > 0)
        .groupBy(*APP_DAY_KEYS, "hour_of_day")
        .agg(
            F.sum("pv").alias("pv"),
            F.count("*").alias("uv"),
            F.count_if(F.col("hour_of_day") == F.col("first_hour")).alias("first_seen"),
        )
    )
    window = Window.partitionBy(*APP_DAY_KEYS).orderBy("hour_of_day")
    return hourly_counts.withColumns(
        {
            "pv_so_far": F.sum("pv").over(window),
            "uv_so_far": F.sum("first_seen").over(window),
        }
    )


def aggregate_by_type_with_totals(df: DataFrame) -> DataFrame:
    """Compute daily PV and UV by application and event type, with totals. `breakdown` names the grouping set."""
    visitor_keys = ["report_date", "uid"]
    dimensions = ["aid", "event_type"]
    base_counts = (
        records.events(df)
        .groupBy(*visitor_keys, *dimensions)
        .agg(F.count("*").alias("pv"))
    )
    breakdowns = {
        "aid_type": dimensions,
        "aid": ["aid"],
        "type": ["event_type"],
        "all": [],
    }
    breakdown_name = F.get(
        F.lit(list(breakdowns)), 2 * F.grouping("aid") + F.grouping("event_type")
    )
    visitors = base_counts.groupingSets(
        [visitor_keys + cols for cols in breakdowns.values()],
        *visitor_keys,
        *dimensions,
    ).agg(breakdown_name.alias("breakdown"), F.sum("pv").alias("pv"))
    return visitors.groupBy("report_date", "breakdown", *dimensions).agg(
        F.sum("pv").alias("pv"), F.count("*").alias("uv")
    )


def aggregate_weekly_and_monthly(df: DataFrame) -> DataFrame:
    """Compute PV, UV, the sum of daily UV and the number of active days per application and calendar period."""
    group_keys = ["period_kind", "period_start", "aid"]
    day_mask = bit_mask(F.datediff("report_date", "period_start"))
    events = records.events(df).select("*", calendar_periods())
    visitors = events.groupBy(*group_keys, "uid").agg(
        F.count("*").alias("pv"), F.bit_or(day_mask).alias("days")
    )
    return visitors.groupBy(*group_keys).agg(
        F.sum("pv").alias("pv"),
        F.count("*").alias("uv"),
        F.sum(F.bit_count("days")).alias("visitor_days"),
        F.bit_count(F.bit_or("days")).alias("active_days"),
    )


def get_top_applications(df: DataFrame, top_n: int) -> DataFrame:
    """Return each day's top applications by UV, with their previous day's rank and day-over-day UV change.

    The window functions run on daily aggregates (one row per application and day) rather than raw events.
    """
    day_window = Window.partitionBy("report_date")
    ranked = aggregate_daily(df.filter(F.col("aid") != "")).select(
        "report_date",
        F.row_number()
        .over(day_window.orderBy(F.desc("uv"), F.desc("pv"), "aid"))
        .alias("place"),
        "aid",
        "pv",
        "uv",
        (F.col("pv") / F.sum("pv").over(day_window)).alias("pv_share"),
    )
    previous_day_window = (
        Window.partitionBy("aid")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-1, -1)
    )
    day_over_day_cols = {
        "uv_change": F.col("uv")
        - F.zeroifnull(F.first("uv").over(previous_day_window)),
        "previous_place": F.first("place").over(previous_day_window),
    }
    return ranked.withColumns(day_over_day_cols).filter(F.col("place") <= top_n)


def top_pages(df: DataFrame, top_n: int) -> DataFrame:
    """Return each application's top pages by PV. Page values are compared without normalization."""
    views = records.events(df.filter(F.col("event_type") == "view")).withColumn(
        "page", records.get_extra_cell("page")
    )
    page_counts = materialize(
        count_pv_uv(views.filter(F.col("page").isNotNull()), ["aid", "page"]), "pages"
    )
    return top_n_by_pv(page_counts, "aid", "page", top_n).select(
        "aid", "place", "page", "pv", "uv", "pv_share"
    )
