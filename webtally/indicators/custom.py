"""User-defined indicators, each written as a SQL query over the `log` view.

Each tick's values are added to the daily totals. To count something only once per day, an indicator declares a
counter: `ext.render` then holds each event's sequence number within its counter, starting at 1 and continuing across
ticks. `dt.regTime` is the user's latest registration time, read from the user table when the indicator runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webtally.functions import keys
from webtally.indicators import first_seen, profiles
from webtally.indicators.job import LOG_VIEW, Indicator, Tick
from webtally.operators.joins import salted_lookup
from webtally.operators.records import as_log_view
from webtally.sinks.store import Table


def _merge_daily_values(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("indicator_value", "ticks")]
    totals = rows.groupBy("indicator_name", "aid", "report_date").agg(
        F.max("run_order").alias("run_order"), *sums
    )
    return totals.withColumn("ticks", F.col("ticks").cast("int"))


# `ticks` is the number of slices that have changed the value.
CUSTOM_REPORT = Table(
    "custom_report",
    "indicator_name string, aid string, report_date date, run_order int, indicator_value bigint, ticks int",
    fold=_merge_daily_values,
)


@dataclass(frozen=True)
class DailyCounter:
    """A running count of the events matching `where`, partitioned by day and the SQL expressions in `per`.

    Events are ordered by tick, then by row key. Non-matching events have a `render` of 0.
    """

    per: Sequence[str]
    where: str = "true"


class SqlIndicators:
    """A registry of SQL indicators for an `IndicatorJob`, iterated in registration order."""

    def __init__(self) -> None:
        self._indicators: list[Indicator] = []

    def __iter__(self) -> Iterator[Indicator]:
        return iter(self._indicators)

    def register_query(
        self,
        name: str,
        description: str,
        query: str,
        counter: DailyCounter | None = None,
    ) -> SqlIndicators:
        """Register a query that returns `aid`, `report_date` and `indicator_value`. Zero values are not stored."""
        update = _SqlIndicatorUpdate(name, len(self._indicators) + 1, query, counter)
        self._indicators.append(Indicator(name, description, update))
        return self

    def register(
        self, name: str, description: str, aggregate: str, where: str = "true"
    ) -> SqlIndicators:
        """Register a count or sum over matching events, grouped by application and day."""
        return self.register_query(
            name, description, _build_daily_query(aggregate, where)
        )

    def register_distinct(
        self, name: str, description: str, expr: str, where: str = "true"
    ) -> SqlIndicators:
        """Register a distinct count of non-null `expr` values over matching events, grouped by application and day."""
        counter = DailyCounter(["aid", expr], f"({where}) AND ({expr}) IS NOT NULL")
        return self.register_query(
            name, description, _build_daily_query("count(*)", "ext.render = 1"), counter
        )


@dataclass(frozen=True)
class _SqlIndicatorUpdate:
    name: str
    run_order: int
    query: str
    counter: DailyCounter | None

    def __call__(self, tick: Tick) -> None:
        view = base_view = as_log_view(tick.events)
        # The profile lookup requires a join, so skip it for indicators that don't reference regTime.
        if "regtime" in f"{self.query} {self.counter}".lower():
            view = _with_reg_time(view, tick)
        if self.counter:
            view = self._with_render(view, tick)
        view.createOrReplaceTempView(LOG_VIEW)
        values = view.sparkSession.sql(self.query).select(
            "aid", "report_date", "indicator_value"
        )
        base_view.createOrReplaceTempView(LOG_VIEW)
        metadata_cols = {
            "indicator_name": F.lit(self.name),
            "run_order": F.lit(self.run_order),
            "ticks": F.lit(1),
        }
        tick.changes.append(
            CUSTOM_REPORT,
            values.withColumns(metadata_cols).filter(F.col("indicator_value") != 0),
        )

    def _with_render(self, view: DataFrame, tick: Tick) -> DataFrame:
        is_counted = F.expr(self.counter.where).eqNullSafe(True)
        day = F.col("dt.date")
        # JSON encoding distinguishes null from the string "null" and prevents delimiter collisions.
        key_json = F.to_json(
            F.array(day, *(F.expr(expr).cast("string") for expr in self.counter.per))
        )
        counter_cols = {
            "counter_key": keys.counter_key(self.name, key_json),
            "report_date": day.cast("date"),
        }
        events = view.filter(is_counted).withColumns(counter_cols)
        numbered = first_seen.count_events(
            tick.changes, events, ["row_key"], first_seen.CUSTOM_COUNTERS
        )
        enriched = numbered.withColumn(
            "ext", F.col("ext").withField("render", F.col("render"))
        )
        return enriched.select(*view.columns).union(view.filter(~is_counted))


def _with_reg_time(view: DataFrame, tick: Tick) -> DataFrame:
    joined = salted_lookup(
        view,
        profiles.read_registration_times(tick.changes, tick.events),
        ["uid"],
        spread_by="row_key",
    )
    return joined.withColumn(
        "dt", F.col("dt").withField("regTime", F.col("reg_time"))
    ).drop("reg_time")


def _build_daily_query(aggregate: str, where: str) -> str:
    columns = f"aid, dt.date AS report_date, {aggregate} AS indicator_value"
    return f"SELECT {columns} FROM {LOG_VIEW} WHERE {where} GROUP BY 1, 2"
