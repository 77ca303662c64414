"""Test that the stored rows a stateful consumer reads per micro-batch do not grow with history."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import add_export_file, day_timestamp, make_message
from tillflow.plans.catch_up import CurrentState
from tillflow.sources.brokers import FolderBroker
from tillflow.streaming.ingest import start_ingestion
from tillflow.streaming.live_revenue import revenue_table, start_live_revenue
from tillflow.streaming.payment_match import match_table, start_payment_match
from tillflow.topics import ORDERS, PAYMENTS

# Per consumer: (start function, options, function that counts the orders or payments in its table).
CONSUMERS = {
    "revenue": (
        start_live_revenue,
        {},
        lambda lake: revenue_table(lake).read().groupBy().sum("payments").first()[0],
    ),
    "match": (
        start_payment_match,
        {},
        lambda lake: match_table(lake).read().filter("paid_in_time").count(),
    ),
    "orders": (
        start_ingestion,
        {"keep_current": [ORDERS]},
        lambda lake: CurrentState(lake, ORDERS).read().count(),
    ),
}


def make_order_traffic(day: float, order_numbers: range) -> list[dict]:
    order_ids = [f"{int(day)}-{number}" for number in order_numbers]
    orders = [
        make_message(ORDERS, day_timestamp(day), order_id=oid) for oid in order_ids
    ]
    return orders + [
        make_message(PAYMENTS, day_timestamp(day), order_id=oid, payment_id=oid)
        for oid in order_ids
    ]


@pytest.mark.parametrize("consumer", CONSUMERS)
def test_micro_batch_reads_only_affected_date_partition(lake, tmp_path, consumer):
    start, options, count_records = CONSUMERS[consumer]
    history = [
        message
        for day in range(1, 21)
        for message in make_order_traffic(day + 0.25, range(100))
    ]
    query = start(
        FolderBroker(add_export_file(tmp_path, "topic_messages", history)),
        lake,
        every="1 second",
        **options,
    )
    try:
        query.processAllAvailable()
        backups = {
            file: file.read_bytes()
            for file in Path(lake.root).rglob("*.parquet")
            if "-01-20" not in str(file)
        }
        assert len(backups) >= 19
        for file in backups:
            file.write_bytes(b"made unreadable for the test")

        add_export_file(
            tmp_path, "topic_messages", make_order_traffic(20.5, range(90, 110))
        )
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()

    for file, content in backups.items():
        file.write_bytes(content)
    assert count_records(lake) == 2010
