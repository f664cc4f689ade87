"""Turns web logs into daily product indicators. Stores and exports are paths or URIs that all executors can reach."""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from inspect import getdoc
from textwrap import indent

from pyspark.sql import DataFrame, SparkSession

from webtally import catalog, migration, offsets, polling
from webtally.functions import clock
from webtally.indicators import end_to_end, late_rows, publish, repair, standard
from webtally.indicators.direct import make_report_sink
from webtally.indicators.job import POLL_SECONDS, IndicatorJob
from webtally.ingest.job import COMMIT_BYTES, IngestJob, LineSink, LogTableSink
from webtally.ingest.seeks import DEFAULT_START_DAY
from webtally.session import build_session
from webtally.sinks.database import Database
from webtally.sinks.store import Store
from webtally.sources.exports import SCHEMAS
from webtally.sources.log_files import LogRoot
from webtally.streaming.job import BATCH_BYTES

BACKFILLS = {"traffic": repair.backfill_traffic, "retention": repair.backfill_retention}
OTHER_REPAIRS = {"counters": repair.rebuild_counters, "late-rows": late_rows.catch_up}
# Credentials come from the environment, which keeps them out of the process list.
JDBC_ENV_VARS = {"user": "WEBTALLY_JDBC_USER", "password": "WEBTALLY_JDBC_PASSWORD"}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("webtally").setLevel(logging.INFO)
    options.command(build_session(), options)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """read new log lines into the log table"""
    sink = (
        make_report_sink(options.keep_days)
        if options.direct
        else LogTableSink(options.fail_on_bad_line)
    )
    job = _build_ingest_job(Store(spark, options.store), sink, options)
    root = LogRoot(spark, options.log_root)
    if options.follow:
        job.follow(root, polling.watch_stop_requests(job.store))
    else:
        job.catch_up(root)


def _count(spark: SparkSession, options: Namespace) -> None:
    """bring users, page views, visitors and retention up to date with the log table"""
    job = _build_indicator_job(spark, options)
    if options.start_day:
        job.start_at(clock.date_to_epoch_ms(options.start_day))
    should_stop = polling.watch_stop_requests(job.state)
    if options.follow:
        job.follow(should_stop)
    else:
        job.catch_up(should_stop)


def _run(spark: SparkSession, options: Namespace) -> None:
    """ingest and count in one application"""
    root = LogRoot(spark, options.log_root)
    counting = _build_indicator_job(spark, options)
    ingest = _build_ingest_job(counting.log, LogTableSink(), options)
    if options.follow:
        end_to_end.run_live(
            root,
            ingest,
            counting,
            polling.watch_stop_requests(counting.log, counting.state),
        )
    else:
        end_to_end.run_pipeline(root, ingest, counting)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """run a streaming job over the Parquet files that arrive in a folder"""
    job = catalog.build_stream_jobs(options.keep_days)[options.job]
    store = Store(spark, options.store)
    should_stop = polling.watch_stop_requests(store)
    reader = spark.readStream.schema(SCHEMAS[job.reads]).option(
        "maxBytesPerTrigger", options.batch_bytes
    )
    rows = reader.parquet(options.inbox)
    query = job.start(
        rows, store, f"{POLL_SECONDS} seconds" if options.follow else None
    )
    while not query.awaitTermination(POLL_SECONDS):
        if should_stop():
            query.stop()


def _stop(spark: SparkSession, options: Namespace) -> None:
    """ask the jobs that are running on a store to end"""
    polling.request_stop(Store(spark, options.store))


def _publish(spark: SparkSession, options: Namespace) -> None:
    """copy both reports to a relational database"""
    credentials = {
        name: os.environ[variable]
        for name, variable in JDBC_ENV_VARS.items()
        if variable in os.environ
    }
    database = Database(spark, options.jdbc_url, credentials)
    store = Store(spark, options.store)
    if options.follow:
        publish.follow(database, store, polling.watch_stop_requests(store))
    else:
        publish.sync_reports(database, store.snapshot())


def _import(spark: SparkSession, options: Namespace) -> None:
    """start a new store from an export"""
    fill = migration.import_log if options.part == "log" else migration.import_state
    fill(options.export, Store(spark, options.store))


def _export(spark: SparkSession, options: Namespace) -> None:
    """write the tables of both stores to a new folder, for queries to run on"""
    # The state is fixed first, so that the log has all that it counted even while the jobs run.
    state = Store(spark, options.state_store).snapshot()
    migration.export(
        Store(spark, options.log_store).snapshot(),
        state,
        options.export,
        options.first_day,
    )


def _repair(spark: SparkSession, options: Namespace) -> None:
    """recount a part of the state from the log; stop the counting job first"""
    if (options.part in BACKFILLS) != bool(options.first_day):
        raise SystemExit(
            f"a first_day goes with {' and '.join(BACKFILLS)}, and with no other repair"
        )
    log = Store(spark, options.log_store).snapshot()
    state = Store(spark, options.state_store)
    rows = repair.counted_rows(log, state.snapshot())
    if options.part in BACKFILLS:
        BACKFILLS[options.part](state, rows, options.first_day, options.zone)
    else:
        OTHER_REPAIRS[options.part](state, rows, options.zone)


def _status(spark: SparkSession, options: Namespace) -> None:
    """print a store's offsets and tables"""
    snapshot = Store(spark, options.store).snapshot()
    print(f"commit: {snapshot.version}")
    for name, value in sorted(snapshot.offsets.items()):
        print(f"{name}: {clock.key_text_at(value) if name in offsets.TIMES else value}")
    print(f"tables: {', '.join(sorted(snapshot.parts))}")


def _unused(spark: SparkSession, options: Namespace) -> None:
    """list the folders that a store no longer needs; nothing is deleted"""
    for path in Store(spark, options.store).unused_folders():
        print(path)


def _table(spark: SparkSession, options: Namespace) -> None:
    """show or save a table of a store"""
    _write_or_show(
        Store(spark, options.store).read(catalog.TABLES[options.name]), options.output
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """show or save a report over an export, or the outcome of a job's trial run on it"""
    _write_or_show(catalog.QUERIES[options.name](spark, options.export), options.output)


def _build_ingest_job(store: Store, sink: LineSink, options: Namespace) -> IngestJob:
    return IngestJob(
        store,
        options.start_day,
        sink,
        options.commit_bytes,
        distrust_future=not options.trust_future,
    )


def _build_indicator_job(spark: SparkSession, options: Namespace) -> IndicatorJob:
    expiry = (
        []
        if options.keep_days is None
        else [standard.make_expiry_indicator(options.keep_days)]
    )
    return IndicatorJob(
        Store(spark, options.log_store),
        Store(spark, options.state_store),
        [*standard.STANDARD_INDICATORS, *expiry],
        zone=options.zone,
        wait_ms=options.wait_minutes * clock.MINUTE_MS,
        longest_slice_ms=options.slice_hours * clock.HOUR_MS,
    )


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("webtally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *paths: str, **choices: Sequence[str]) -> ArgumentParser:
        arguments = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        arguments.set_defaults(command=run)
        for name, values in choices.items():
            arguments.add_argument(
                name, choices=values, metavar=name, help=", ".join(values)
            )
        for name in paths:
            arguments.add_argument(name)
        return arguments

    ingest = command(_ingest, "log_root", "store")
    count = command(_count, "log_store", "state_store")
    run = command(_run, "log_root", "log_store", "state_store")
    stream = command(_stream, "inbox", "store", job=catalog.build_stream_jobs())
    command(_stop, "store")
    publishing = command(_publish, "store", "jdbc_url")
    command(_import, "export", "store", part=["log", "state"])
    export = command(_export, "log_store", "state_store", "export")
    repairing = command(
        _repair, "log_store", "state_store", part=BACKFILLS | OTHER_REPAIRS
    )
    command(_status, "store")
    command(_unused, "store")
    table = command(_table, "store", name=catalog.TABLES)
    query = command(_query, "export", name=catalog.QUERIES)

    query.formatter_class = RawDescriptionHelpFormatter
    query.epilog = "\n\n".join(
        f"{name}\n{indent(getdoc(run), '    ')}"
        for name, run in catalog.QUERIES.items()
    )

    day = date.fromisoformat
    sinks = ingest.add_mutually_exclusive_group()
    sinks.add_argument(
        "--fail-on-bad-line",
        action="store_true",
        help="fail instead of setting the line aside",
    )
    sinks.add_argument(
        "--direct",
        action="store_true",
        help="count into the daily report and keep no log table",
    )
    count.add_argument(
        "--start-day", type=day, help="where a new state store begins to count"
    )
    export.add_argument(
        "--first-day", type=day, help="leave out the log before this day"
    )
    repairing.add_argument(
        "first_day",
        type=day,
        nargs="?",
        help="the first day that the log covers in full",
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most input in one micro-batch",
    )
    for arguments in (ingest, run):
        arguments.add_argument(
            "--start-day",
            type=day,
            default=DEFAULT_START_DAY,
            help="where a new store begins",
        )
        arguments.add_argument(
            "--commit-bytes",
            type=int,
            default=COMMIT_BYTES,
            help="the most to read in one commit",
        )
        arguments.add_argument(
            "--trust-future",
            action="store_true",
            help="let future dates move the offsets",
        )
    for arguments in (count, run):
        wait = offsets.LATE_WAIT_MS // clock.MINUTE_MS
        arguments.add_argument(
            "--wait-minutes",
            type=int,
            default=wait,
            help="how long to wait for late rows",
        )
        arguments.add_argument(
            "--slice-hours",
            type=int,
            default=24,
            help="the most key time to count in one commit",
        )
    for arguments in (count, run, ingest, stream):
        arguments.add_argument(
            "--keep-days", type=int, help="forget who was seen on days older than this"
        )
    for arguments in (count, run, repairing):
        arguments.add_argument(
            "--zone", default="UTC", help="the time zone whose days are reported"
        )
    for arguments in (ingest, count, run, stream, publishing):
        arguments.add_argument(
            "--follow", action="store_true", help="keep running until asked to stop"
        )
    for arguments in (table, query):
        arguments.add_argument("--output", help="a new folder to write Parquet to")
    return parser
