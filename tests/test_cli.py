"""End-to-end CLI tests covering import, ingestion, loads, refresh, data quality checks and queries."""

from __future__ import annotations

from datetime import UTC, datetime

from tests.builders import (
    add_export_file,
    day_timestamp,
    make_log_row,
    make_message,
    write_export,
)
from tillflow.cli import main
from tillflow.plans import views
from tillflow.sources.metric_store import MetricTable
from tillflow.topics import INVENTORY, ORDERS, PAYMENTS, PRODUCTS, USERS


def test_commands_end_to_end(lake, tmp_path, capsys):
    def run(command, *options, status=0):
        assert main([command, "--lake", lake.root, *options]) == status
        return "".join(capsys.readouterr()).replace(" ", "")

    export_dir = write_export(
        tmp_path / "exports",
        events_raw=[make_log_row(USERS), make_log_row(PRODUCTS), make_log_row(ORDERS)],
    )
    pending_messages = [
        make_message(PAYMENTS, day_timestamp(2), amount=1200),
        make_message(
            PAYMENTS, day_timestamp(2), payment_id="PAY-2", amount=1500, currency="usd"
        ),
        make_message(INVENTORY, day_timestamp(2), stock_level=3),
    ]
    message_args = (
        "--messages",
        add_export_file(tmp_path, "topic_messages", pending_messages),
    )
    clock_args = ("--clock", "2024-01-02T00:20:00")

    assert "empty" in run("freshness", status=1)
    run("import", export_dir)
    assert "fact_orders" not in run(
        "run-all", *message_args, *clock_args, "--skip-refresh"
    )
    counts = run("run-all", *message_args, *clock_args)
    for line in (
        "events_raw|5|",
        "dead_letters|1|",
        "fraud_alerts|2|2700.00",
        "daily_revenue|1|1200.00",
    ):
        assert line in counts
    assert sorted(run("counts").split()) == sorted(counts.split())

    assert run("freshness", *clock_args).startswith("warn")
    run("freshness", *clock_args, "--error-after", "15", status=1)
    assert "payments_clean|1|0|0|1" in run("load-clean", *clock_args, "--strict")
    assert "fact_payments|1|0|0|1" in run("load-star", *clock_args, "--strict")
    run("monitor", *message_args)
    run("live", "revenue", *message_args)
    assert "total_revenue|1200.00" in run("report", "metrics")
    assert "1|PRD-1|Lamp|1|50.00" in run("report", "products")
    assert "1200.00" in run(
        "sql",
        "select revenue from live_revenue join gold_daily_revenue using (revenue)",
    )
    assert "1200.00" in run("sql", "select * from gold.daily_revenue")
    assert "Stored1rows" in run("load-inventory", *clock_args)
    run("watch-silence", *message_args)
    assert "log_rows" in run("erase-users")
    assert "only_" not in run("reconcile")
    run("load-verified")
    assert "auditors|payments_events|0|2|" in run(
        "positions", "auditors", *message_args
    )
    run("track-orders", f"{export_dir}/events_raw.parquet")
    run("analyze", "payment_reconciliation")
    assert "overpaid" in run(
        "sql",
        "select * from insights_payment_reconciliation join live_orders using (order_id)",
    )
    assert all(
        read().columns
        for name, read in views.get_view_readers(lake).items()
        if not name.startswith("insights")
    )

    assert "Published1" in run("replay", *message_args)
    redelivery = pending_messages[0] | {"msg_offset": 1, "arrival_ts": day_timestamp(3)}
    add_export_file(tmp_path, "topic_messages", [redelivery])
    run("ingest", *message_args)
    assert "uniqueonstg_payments.event_id:1" in run("test", status=1)
    assert "Kept6rows" in run("compact-log")


def test_metric_ids_are_unique_across_monitor_and_load_and_announced_reject_counts_once(
    lake, tmp_path
):
    export_dir = write_export(
        tmp_path / "exports",
        stored_metrics=[{"metric_id": metric_id} for metric_id in (1, 2, 3)],
    )
    invalid_message = make_message(ORDERS, arrived=datetime.now(UTC), quantity=0)
    message_args = "--messages", add_export_file(
        tmp_path, "topic_messages", [invalid_message]
    )
    for command in (
        ("import", export_dir),
        ("ingest", *message_args, "--announce-rejects"),
        ("monitor", *message_args),
        ("load-star",),
    ):
        assert main([*command, "--lake", lake.root]) == 0

    metrics = MetricTable(lake).read().collect()
    assert len({row.metric_id for row in metrics}) == len(metrics) >= 9
    assert all(row.metric_id > 3 for row in metrics if row.metric_name)
    assert (
        max(row.metric_value for row in metrics if row.metric_name == "failed_events")
        == 1
    )
