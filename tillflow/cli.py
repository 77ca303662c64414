"""Command-line interface with one subcommand per job, for scheduled or manual runs.

A command exits with status 1 if a load is rejected, data tests fail, the raw log is stale or a table is missing.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from tillflow.functions.values import in_utc
from tillflow.operators import checks, marts, metrics
from tillflow.operators.alerts import FRAUD_THRESHOLD, LOW_STOCK_THRESHOLD
from tillflow.operators.constraints import ConstraintViolationError, raise_if_rejected
from tillflow.plans import upkeep, views
from tillflow.plans.clean_load import load_clean_tables
from tillflow.plans.end_to_end import layer_counts, run_end_to_end
from tillflow.plans.erasure import erase_closed_accounts
from tillflow.plans.gate import validate_and_publish
from tillflow.plans.importing import IMPORTABLE, import_tables
from tillflow.plans.insights import INSIGHTS, publish_insight
from tillflow.plans.inventory_load import load_inventory_fact
from tillflow.plans.loads import build_load_report
from tillflow.plans.operation import run_scheduled_pipeline
from tillflow.plans.quality import (
    ChecksFailed,
    check_freshness,
    check_warehouse,
    require_passing,
)
from tillflow.plans.reconcile import reconcile_star_schemas
from tillflow.plans.refresh import (
    read_published_models,
    refresh_warehouse,
    staging_views,
)
from tillflow.plans.replay import replay_dead_letters
from tillflow.plans.star_load import load_star, star_table
from tillflow.sources.brokers import (
    Broker,
    FolderBroker,
    KafkaBroker,
    as_messages,
    stream_parquet,
)
from tillflow.sources.bronze import (
    dead_letter_table,
    log_table,
    scan_log,
    unannounced_letters,
)
from tillflow.sources.exports import LOG_SCHEMA
from tillflow.sources.lake import Lake
from tillflow.streaming.alerts import start_fraud_alerts, start_stock_alerts
from tillflow.streaming.ingest import start_ingestion
from tillflow.streaming.live_revenue import start_live_revenue
from tillflow.streaming.monitor import MONITORED_TOPICS, start_monitor
from tillflow.streaming.order_state import start_order_state
from tillflow.streaming.payment_match import start_payment_match
from tillflow.streaming.positions import position_table, start_position_tracking
from tillflow.streaming.silence import start_silence_monitor
from tillflow.streaming.velocity import start_velocity_alerts
from tillflow.topics import PRODUCTS, USERS, WAREHOUSE_TOPICS

Arguments = argparse.Namespace
Option = Callable[[argparse.ArgumentParser], object]
Handler = Callable[[Lake, Arguments], None]

_COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}
_ENTITIES = {topic.entity: topic for topic in WAREHOUSE_TOPICS}


def _command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _option(name: str, help_text: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(name, help=help_text, **kwargs)


def _parse_timestamp(text: str) -> datetime:
    return in_utc(datetime.fromisoformat(text))


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _add_broker_options(parser: argparse.ArgumentParser) -> None:
    broker_group = parser.add_mutually_exclusive_group()
    broker_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    broker_group.add_argument(
        "--messages",
        metavar="FOLDER",
        help="a folder of Parquet messages that stands for the topics",
    )
    parser.add_argument(
        "--batch-size",
        type=int,
        help="the most messages (Kafka) or files (folder) in a batch",
    )


def _create_broker(args: Arguments) -> Broker:
    if args.kafka:
        return KafkaBroker(args.kafka, args.batch_size)
    if args.messages:
        return FolderBroker(args.messages, args.batch_size)
    raise SystemExit("Say where the topics are, with --kafka or --messages.")


def _show(df: DataFrame, num_rows: int = 50) -> None:
    df.show(num_rows, truncate=False)


_CLOCK = _option(
    "--clock",
    "the run's time in ISO 8601 (default: now); give a retry the same one",
    type=_parse_timestamp,
)
_EVERY = _option(
    "--every",
    'keep running with this trigger, such as "1 minute" (default: stop when caught up)',
)
_SINCE = _option(
    "--since",
    "ignore earlier arrivals (default: start from the earliest)",
    type=_parse_timestamp,
)
_STRICT = _option(
    "--strict", "refuse the load if any row breaks a constraint", action="store_true"
)
_WARN_AFTER = _option(
    "--warn-after", "minutes", type=_parse_minutes, default=checks.WARN_AFTER
)
_ERROR_AFTER = _option(
    "--error-after", "minutes", type=_parse_minutes, default=checks.ERROR_AFTER
)
_ROWS = _option("--rows", "how many rows to show", type=int, default=marts.PREVIEW_ROWS)


@_command(
    "import",
    _option("exports", "a folder of exported tables"),
    _option(
        "--tables",
        "which ones to import",
        nargs="+",
        choices=IMPORTABLE,
        default=IMPORTABLE,
    ),
)
def _import(lake: Lake, args: Arguments) -> None:
    """Bootstrap the lake from an existing warehouse's exported tables."""
    import_tables(lake, args.exports, args.tables)


@_command(
    "publish",
    _option("topic", "where to send them"),
    _option("events", "Parquet events"),
    _add_broker_options,
)
def _publish(lake: Lake, args: Arguments) -> None:
    """Publish typed events to a topic as keyed JSON messages."""
    _create_broker(args).publish(
        as_messages(lake.spark.read.parquet(args.events), args.topic)
    )


@_command(
    "ingest",
    _add_broker_options,
    _EVERY,
    _option(
        "--announce-rejects",
        "also send rejects to the dead-letter topic",
        action="store_true",
    ),
    _option(
        "--keep-current",
        "entities to catch up with each batch",
        nargs="+",
        choices=_ENTITIES,
        default=(),
    ),
)
def _ingest(lake: Lake, args: Arguments) -> None:
    """Ingest valid events into the raw log and route invalid ones to the dead-letter table."""
    broker = _create_broker(args)
    topics = [_ENTITIES[name] for name in args.keep_current]
    dead_letter_broker = broker if args.announce_rejects else None
    start_ingestion(
        broker, lake, args.every, announce_to=dead_letter_broker, keep_current=topics
    ).awaitTermination()
    log_table(lake).compact()


@_command(
    "fraud-alerts",
    _add_broker_options,
    _EVERY,
    _option(
        "--threshold",
        "the least amount that alerts",
        type=float,
        default=FRAUD_THRESHOLD,
    ),
)
def _fraud_alerts(lake: Lake, args: Arguments) -> None:
    """Raise a scored fraud alert for every payment at or above the threshold."""
    start_fraud_alerts(
        _create_broker(args), lake, args.threshold, args.every
    ).awaitTermination()


@_command(
    "stock-alerts",
    _add_broker_options,
    _EVERY,
    _option(
        "--threshold",
        "the highest level that alerts",
        type=int,
        default=LOW_STOCK_THRESHOLD,
    ),
)
def _stock_alerts(lake: Lake, args: Arguments) -> None:
    """Raise an alert for every low stock reading."""
    start_stock_alerts(
        _create_broker(args), lake, args.threshold, args.every
    ).awaitTermination()


@_command(
    "monitor",
    _add_broker_options,
    _EVERY,
    _option(
        "--target-rate",
        "expected events per minute",
        type=int,
        default=metrics.TARGET_EVENTS_PER_MINUTE,
    ),
    _SINCE,
)
def _monitor(lake: Lake, args: Arguments) -> None:
    """Record per-minute throughput, shortfall, failure and revenue metrics."""

    def get_total_revenue(_: Column) -> Decimal:
        mart = lake.table("gold.daily_revenue")
        return metrics.total_revenue(mart.read()) if mart.exists() else Decimal(0)

    read_dead_letters = partial(unannounced_letters, lake)
    start_monitor(
        _create_broker(args),
        lake,
        read_dead_letters,
        get_total_revenue,
        args.target_rate,
        args.since,
        args.every,
    ).awaitTermination()


@_command("watch-silence", _add_broker_options, _EVERY, _WARN_AFTER, _ERROR_AFTER)
def _watch_silence(lake: Lake, args: Arguments) -> None:
    """Maintain an alert for each period of inactivity on an event topic."""
    start_silence_monitor(
        _create_broker(args), lake, args.warn_after, args.error_after, args.every
    ).awaitTermination()


_LIVE_TABLES = {
    "revenue": start_live_revenue,
    "payment-matches": start_payment_match,
    "velocity": start_velocity_alerts,
}


@_command(
    "live",
    _option("table", "which one to keep", choices=_LIVE_TABLES),
    _add_broker_options,
    _EVERY,
)
def _live(lake: Lake, args: Arguments) -> None:
    """Stream updates from the topics into the selected live table."""
    _LIVE_TABLES[args.table](
        _create_broker(args), lake, every=args.every
    ).awaitTermination()


@_command(
    "track-orders",
    _option("log", "a folder that Parquet files of raw log rows are added to"),
    _EVERY,
)
def _track_orders(lake: Lake, args: Arguments) -> None:
    """Stream updates from an append-only copy of the raw log into the live order table."""
    start_order_state(
        stream_parquet(lake.spark, args.log, LOG_SCHEMA), lake, args.every
    ).awaitTermination()


@_command(
    "positions",
    _option("group", "the consumer group's name"),
    _add_broker_options,
    _SINCE,
)
def _positions(lake: Lake, args: Arguments) -> None:
    """Consume all topics as a separate consumer group and show each partition's offset."""
    start_position_tracking(
        _create_broker(args), lake, args.group, MONITORED_TOPICS, args.since
    ).awaitTermination()
    _show(
        position_table(lake, args.group).read().orderBy("topic", "partition_no"), 1000
    )


@_command(
    "load-clean",
    _CLOCK,
    _STRICT,
    _option(
        "--settled-before",
        "a past midnight; earlier rows are parsed again only if they change",
        type=_parse_timestamp,
    ),
)
def _load_clean(lake: Lake, args: Arguments) -> None:
    """Upsert the latest state of every entity into the clean tables."""
    load_results = load_clean_tables(
        scan_log(lake),
        lake,
        args.clock,
        args.strict,
        settled_before=args.settled_before,
    )
    _show(build_load_report(load_results))


@_command("load-star", _CLOCK, _STRICT)
def _load_star(lake: Lake, args: Arguments) -> None:
    """Upsert the clean tables into the incremental star schema and append the daily KPIs."""
    _show(build_load_report(load_star(lake, lake, args.clock, args.strict)))


@_command("load-inventory", _CLOCK)
def _load_inventory(lake: Lake, args: Arguments) -> None:
    """Rebuild the daily inventory fact table."""
    print(
        f"Stored {load_inventory_fact(scan_log(lake), lake, args.clock).count()} rows"
    )


@_command(
    "operate",
    _option("clocks", "the times of the loads", nargs="+", type=_parse_timestamp),
    _add_broker_options,
)
def _process_backlog(lake: Lake, args: Arguments) -> None:
    """Ingest the topic backlog, run both loads as of each run timestamp and record per-minute metrics."""
    run_scheduled_pipeline(_create_broker(args), lake, args.clocks)


@_command("load-verified")
def _load_verified(lake: Lake, args: Arguments) -> None:
    """Publish the current entities only if there are no constraint violations."""
    existing_dimensions = {
        topic: star_table(lake, topic).read() for topic in (USERS, PRODUCTS)
    }
    violations_df = validate_and_publish(scan_log(lake), lake, existing_dimensions)
    _show(violations_df)
    raise_if_rejected({"the verified tables": violations_df})


@_command("reconcile")
def _reconcile(lake: Lake, args: Arguments) -> None:
    """Count the rows that differ between the full-refresh and incremental star schemas."""
    diff_df = reconcile_star_schemas(read_published_models(lake), lake)
    _show(
        diff_df.groupBy("table_name", "difference", "changed_columns")
        .count()
        .orderBy("table_name", "difference")
    )


@_command("analyze", _option("name", "which one", choices=INSIGHTS), _CLOCK, _ROWS)
def _analyze(lake: Lake, args: Arguments) -> None:
    """Run an analysis or ML model on the raw log, store its result and show the first rows."""
    _show(publish_insight(lake, args.name, args.clock), args.rows)


@_command("refresh", _CLOCK)
def _refresh(lake: Lake, args: Arguments) -> None:
    """Rebuild the silver and gold tables from the raw log."""
    print("Published", ", ".join(refresh_warehouse(scan_log(lake), lake, args.clock)))


@_command("test")
def _test(lake: Lake, args: Arguments) -> None:
    """Run the data tests on the refreshed tables and on staging models built from the current raw log."""
    report_df = check_warehouse(
        read_published_models(lake) | staging_views(scan_log(lake)), lake
    )
    _show(report_df)
    require_passing(report_df)


@_command("freshness", _CLOCK, _WARN_AFTER, _ERROR_AFTER)
def _check_freshness(lake: Lake, args: Arguments) -> None:
    """Check the freshness of the raw log."""
    result = check_freshness(lake, args.clock, args.warn_after, args.error_after)
    message = (
        "the log is empty"
        if result.age_seconds is None
        else f"the newest row is {result.age_seconds} s old"
    )
    if result.status == "error":
        raise ChecksFailed(message)
    print(f"{result.status}: {message}")


@_command(
    "run-all",
    _add_broker_options,
    _CLOCK,
    _option("--skip-streams", "leave the topics unread", action="store_true"),
    _option(
        "--skip-refresh", "neither refresh nor test the warehouse", action="store_true"
    ),
)
def _run_all(lake: Lake, args: Arguments) -> None:
    """Process all available messages into the raw log and alerts, then refresh and test the warehouse."""
    broker = None if args.skip_streams else _create_broker(args)
    result = run_end_to_end(
        broker, lake, args.clock, args.skip_streams, args.skip_refresh
    )
    _show(result.layer_counts)
    if result.quality_report is not None:
        require_passing(result.quality_report)


@_command("replay", _add_broker_options)
def _replay(lake: Lake, args: Arguments) -> None:
    """Repair dead letters and republish the events missing from the raw log."""
    recovered_df = replay_dead_letters(
        dead_letter_table(lake).read(), scan_log(lake), _create_broker(args), lake
    )
    print(f"Published {recovered_df.count()} recovered events")


@_command("compact-log")
def _compact_log(lake: Lake, args: Arguments) -> None:
    """Write a deduplicated copy of the raw log, dropping redelivered events."""
    print(f"Kept {upkeep.compact_log(scan_log(lake), lake).count()} rows")


@_command("erase-users", _ROWS)
def _erase_users(lake: Lake, args: Arguments) -> None:
    """Erase closed accounts' personal data from the raw log, the dead-letter table and the user dimension."""
    table_dfs = [
        table.read()
        for table in (log_table(lake), dead_letter_table(lake), star_table(lake, USERS))
    ]
    _show(erase_closed_accounts(*table_dfs, lake), args.rows)


_REPORTS = {
    "revenue": ("gold_daily_revenue", marts.recent_revenue),
    "customers": ("gold_customer_lifetime_value", marts.top_customers),
    "products": ("gold_top_selling_products", marts.top_products),
    "conversion": ("gold_conversion_rate", marts.conversion_preview),
    "metrics": ("monitoring_metrics", metrics.latest_metrics),
}


@_command("report", _option("name", "which report", choices=_REPORTS), _ROWS)
def _report(lake: Lake, args: Arguments) -> None:
    """Show the first rows of a report."""
    view_name, build_preview = _REPORTS[args.name]
    _show(
        build_preview(views.get_view_readers(lake)[view_name](), args.rows), args.rows
    )


@_command("counts")
def _show_counts(lake: Lake, args: Arguments) -> None:
    """Show row counts for each layer."""
    _show(layer_counts(lake))


@_command(
    "sql",
    _option("statement", "Spark SQL over names such as gold.daily_revenue"),
    _ROWS,
)
def _sql(lake: Lake, args: Arguments) -> None:
    """Query the lake's tables."""
    _show(views.run_sql(lake, args.statement), args.rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillflow", description=__doc__)
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--lake", required=True, help="the folder that holds the tables"
        )
        for add_option in options:
            add_option(subparser)
        subparser.set_defaults(command=name, handler=handler, clock=datetime.now(UTC))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tillflow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tillflow {args.command}").getOrCreate()
    try:
        args.handler(Lake(spark, args.lake), args)
    except (ChecksFailed, ConstraintViolationError, FileNotFoundError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    return 0
