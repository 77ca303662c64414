"""Tests for the analysis queries on small event logs with hand-computed results. Day 1 is Monday, 2024-01-01."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.builders import (
    MISSING,
    day_timestamp,
    make_log_df,
    make_log_row,
    make_uuid,
    write_export,
)
from tests.oracle import assert_same_rows, collect_records
from tillflow.plans import upkeep
from tillflow.queries import analyses, warehouse
from tillflow.topics import INVENTORY, ORDERS, PAYMENTS, PRODUCTS, SHIPPING, USERS


def day_date(day: int):
    return day_timestamp(day).date()


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query, log, **tables) -> set[tuple]:
        rows = [
            tuple(row.values())
            for row in collect_records(
                query(spark, write_export(tmp_path, events_raw=log, **tables))
            )
        ]
        assert len(set(rows)) == len(rows)
        return set(rows)

    return run_query


def test_funnel_counts_refunded_orders_as_paid_and_unpaid_orders_as_not_shipped(result):
    log = [
        make_log_row(ORDERS, day_timestamp(1), order_id=order_id) for order_id in "ABC"
    ]
    log += [
        make_log_row(ORDERS, day_timestamp(3), order_id="B", order_status="CANCELLED"),
        make_log_row(ORDERS, day_timestamp(2), order_id="D"),
    ]
    log += [
        make_log_row(PAYMENTS, order_id=order_id, payment_id=order_id)
        for order_id in "AAB"
    ]
    log += [
        make_log_row(
            PAYMENTS,
            day_timestamp(3),
            order_id="B",
            payment_id="B",
            payment_status="REFUNDED",
        )
    ]
    log += [
        make_log_row(SHIPPING, order_id=order_id, shipping_status="DELIVERED")
        for order_id in "AC"
    ]
    log += [make_log_row(SHIPPING, order_id="B", shipping_status="IN_TRANSIT")]
    assert result(analyses.order_funnel, log) == {
        (day_date(1), 3, 2, 2, 1, 1),
        (day_date(2), 1, 0, 0, 0, 0),
    }


def test_reconciliation_classifies_every_outcome(result):
    log = [
        make_log_row(ORDERS, order_id=order_id)
        for order_id in ("split", "short", "refunded")
    ]
    log += [make_log_row(ORDERS, order_id="cancelled", order_status="CANCELLED")]
    payments = [
        ("split", 20, {}),
        ("split", 30, {"currency": "EUR"}),
        ("short", 49, {}),
        ("cancelled", 50, {}),
    ]
    payments += [("refunded", 50, {"payment_status": "REFUNDED"}), ("unknown", 5, {})]
    log += [
        make_log_row(
            PAYMENTS,
            payment_id=f"{order_id}{amount}",
            order_id=order_id,
            amount=amount,
            **overrides,
        )
        for order_id, amount, overrides in payments
    ]
    assert result(analyses.order_payment_reconciliation, log) == {
        ("split", "PLACED", 50, 2, 50, 0, 0, "settled", True),
        ("short", "PLACED", 50, 1, 49, 0, -1, "underpaid", False),
        ("refunded", "PLACED", 50, 1, 0, 50, -50, "unpaid", False),
        ("cancelled", "CANCELLED", 50, 1, 50, 0, 50, "overpaid", False),
        ("unknown", None, None, 1, 5, 0, 5, "no_order", False),
    }


def test_price_is_effective_from_event_time_regardless_of_ingestion_time(result):
    log = [
        make_log_row(PRODUCTS, day_timestamp(2), unit_price=50),
        make_log_row(
            PRODUCTS, day_timestamp(4), landed=day_timestamp(9), unit_price=60
        ),
    ]
    log += [
        make_log_row(ORDERS, day_timestamp(day), order_id=f"at {day}", quantity=2)
        for day in (1, 3, 4)
    ]
    log += [make_log_row(ORDERS, day_timestamp(5), order_id="at 3", unit_price=1)]
    assert result(analyses.order_price_audit, log) == {
        ("at 1", "PRD-1", day_timestamp(1), 2, 50, None, None, "no_price"),
        ("at 3", "PRD-1", day_timestamp(3), 2, 50, 50, 0, "match"),
        ("at 4", "PRD-1", day_timestamp(4), 2, 50, 60, -20, "below"),
    }


def test_rollup_counts_distinct_buyers_per_subtotal(result):
    log = [
        make_log_row(USERS),
        make_log_row(PRODUCTS),
        make_log_row(ORDERS),
        make_log_row(ORDERS, order_id="ORD-2", product_id="PRD-9"),
    ]
    payments = [("ORD-1", 1), ("ORD-1", 2), ("ORD-2", 4), ("ORD-9", 8)]
    log += [
        make_log_row(PAYMENTS, payment_id=str(amount), order_id=order_id, amount=amount)
        for order_id, amount in payments
    ]
    assert result(analyses.revenue_rollup, log) == {
        (3, "USD", "US", "Lighting", 3, 2, 1, 1),
        (3, "USD", "US", "Unknown", 4, 1, 1, 1),
        (2, "USD", "US", "ALL", 7, 3, 2, 1),
        (1, "USD", "ALL", "ALL", 7, 3, 2, 1),
    }


def test_restatement_reports_late_corrected_and_refunded_payments(result):
    late_arrival = {"landed": day_timestamp(50)}
    log = [
        make_log_row(ORDERS),
        *(
            make_log_row(PAYMENTS, day_timestamp(2), payment_id=payment_id, amount=10)
            for payment_id in "ABC"
        ),
    ]
    log += [
        make_log_row(
            PAYMENTS, day_timestamp(2.5), payment_id="B", amount=12, **late_arrival
        )
    ]
    log += [
        make_log_row(
            PAYMENTS, day_timestamp(50), payment_id="C", payment_status="REFUNDED"
        )
    ]
    log += [
        make_log_row(
            PAYMENTS, day_timestamp(3), payment_id="D", amount=7, **late_arrival
        ),
        make_log_row(PAYMENTS, day_timestamp(50), payment_id="E"),
    ]
    assert result(analyses.revenue_restatement, log) == {
        (day_date(2), 30, 22, -8, 0, 1, 1),
        (day_date(3), 0, 7, 7, 1, 0, 0),
    }


def test_reverting_to_earlier_profile_creates_new_version(result):
    log = [
        make_log_row(USERS, day_timestamp(day), city=city)
        for day, city in enumerate(["Home", "Home", None, "Home"], start=1)
    ]
    log += [
        make_log_row(
            USERS,
            day_timestamp(3),
            landed=day_timestamp(2),
            city="Overruled at the same instant",
        )
    ]
    assert {
        (row[1], row[4], *row[-3:]) for row in result(analyses.user_history, log)
    } == {
        (1, "Home", day_timestamp(1), day_timestamp(3), False),
        (2, None, day_timestamp(3), day_timestamp(4), False),
        (3, "Home", day_timestamp(4), None, True),
    }


def test_retention_excludes_guests_and_cancellations(result):
    orders = [
        ("A", 1),
        ("B", 7),
        ("C", 7),
        ("A", 15),
        ("A", 16),
        ("USR-0000", 1),
        ("D", 8),
    ]
    log = [
        make_log_row(
            ORDERS, day_timestamp(day), order_id=f"{user_id}{day}", user_id=user_id
        )
        for user_id, day in orders
    ]
    log += [
        make_log_row(ORDERS, day_timestamp(1), user_id="D", order_status="CANCELLED")
    ]
    assert result(analyses.cohort_retention, log) == {
        (day_date(1), 0, 3, 3, 150, 100),
        (day_date(1), 2, 3, 1, 100, Decimal("33.33")),
        (day_date(8), 0, 1, 1, 50, 100),
    }


def test_carrier_percentiles_use_nearest_rank_method(result):
    def make_delivery(hours):
        delivered_at = (day_timestamp(2) + timedelta(hours=hours)).isoformat()
        return make_log_row(
            SHIPPING,
            shipment_id=str(hours),
            shipping_status="DELIVERED",
            delivered_timestamp=delivered_at,
        )

    log = [
        *map(make_delivery, [-1, *range(20, 221, 20)]),
        make_log_row(SHIPPING, carrier=MISSING),
    ]
    assert result(analyses.carrier_performance, log) == {
        ("Testpost", day_date(1), 12, 11, 9, 0, 120, 200),
        ("UNKNOWN", day_date(1), 1, 0, 0, 1, None, None),
    }


def test_days_of_cover_use_exactly_the_last_fourteen_days(result):
    log = [
        make_log_row(INVENTORY, day_timestamp(1), stock_level=99),
        make_log_row(INVENTORY, day_timestamp(2), stock_level=20),
    ]
    log += [
        make_log_row(INVENTORY, warehouse_id="WH-2", stock_level=0, reorder_level=None)
    ]
    log += [make_log_row(INVENTORY, product_id="PRD-2")]
    log += [
        make_log_row(ORDERS, day_timestamp(day), order_id=str(day), quantity=3)
        for day in (43.9, 44, 57.9, 58)
    ]
    assert result(analyses.inventory_position, log) == {
        ("PRD-1", 2, 20, 1, 6, Decimal("46.67")),
        ("PRD-2", 1, 40, 0, 0, None),
    }


def test_last_low_stock_episode_can_be_open_ended(result):
    log = [
        make_log_row(INVENTORY, day_timestamp(day), stock_level=level)
        for day, level in enumerate([16, 15, 3, 16, 40, 9], 1)
    ]
    assert result(analyses.low_stock_episodes, log) == {
        ("PRD-1", "WH-1", 1, day_timestamp(2), day_timestamp(4), 2, 3),
        ("PRD-1", "WH-1", 2, day_timestamp(6), None, 1, 9),
    }


def test_reject_rate_deduplicates_dead_letters(result):
    log = [
        make_log_row(
            ORDERS,
            day_timestamp(1),
            landed=day_timestamp(1) + timedelta(minutes=minutes),
        )
        for minutes in (0, 30, 31, 32)
    ]
    dead_letter = {
        "event_timestamp": day_timestamp(1),
        "source_topic": ORDERS.name,
        "payload": "{}",
    }
    dead_letters = [
        dead_letter | {"failure_reason": reason}
        for reason in ["unexpected_error:b"] * 2 + ["schema_validation:a"]
    ]
    expected = (
        day_date(1),
        ORDERS.name,
        4,
        2,
        2,
        1,
        Decimal("33.33"),
        "schema_validation:a",
    )
    assert result(analyses.daily_reject_rate, log, dead_letters=dead_letters) == {
        expected
    }


def test_schema_drift_uses_last_duplicate_key_and_ignores_nested_fields(result):
    payloads = [
        '{"quantity": "1", "quantity": 1}',
        '{"quantity": "1", "a.b": {"c": 1}}',
        '{"quantity": 2.5}',
        "[1]",
    ]
    log = [
        make_log_row(ORDERS, day_timestamp(day), payload=payload)
        for day, payload in enumerate(payloads, start=1)
    ]
    assert {row[2:] for row in result(analyses.payload_schema_drift, log)} == {
        ("quantity", "number", 2, day_date(1), day_date(3), True),
        ("quantity", "string", 1, day_date(2), day_date(2), True),
        ("a.b", "object", 1, day_date(2), day_date(2), False),
    }


def test_sales_calendar_has_no_gaps(result):
    rows = result(
        warehouse.calendar_sales,
        [
            make_log_row(ORDERS, day_timestamp(2)),
            make_log_row(PAYMENTS, day_timestamp(3), amount=20),
        ],
    )
    assert len(rows) == 731
    assert {(row[1], *row[-2:]) for row in rows if any(row[-2:])} == {
        (day_date(2), 1, 0),
        (day_date(3), 0, 20),
    }


def test_backward_status_change_counts_as_separate_transition(result):
    status_events = [
        (1, "PLACED"),
        (1.25, "PLACED"),
        (1.5, "CONFIRMED"),
        (2, "PLACED"),
        (4, "CONFIRMED"),
        (5, "CONFIRMED"),
    ]
    log = [
        make_log_row(ORDERS, day_timestamp(day), order_status=status)
        for day, status in status_events
    ]
    assert {row[1:] for row in result(analyses.status_transitions, log)} == {
        ("PLACED", "CONFIRMED", 2, 1, 3, 30, 48),
        ("CONFIRMED", "PLACED", 1, 1, 1, 12, 12),
        ("CONFIRMED", None, 1, 1, 2, None, None),
    }


def test_stock_is_forward_filled_and_valued_at_daily_price(result):
    readings = [(54.1, 9), (54.9, 10), (56, 4), (58, 0)]
    log = [
        make_log_row(PRODUCTS, day_timestamp(55.9)),
        *(
            make_log_row(INVENTORY, day_timestamp(day), stock_level=level)
            for day, level in readings
        ),
    ]
    assert {row[2:] for row in result(warehouse.fact_inventory_daily, log)} == {
        (day_date(54), 10, day_timestamp(54.9), None, None, None),
        (day_date(55), 10, day_timestamp(54.9), 0, 50, 500),
        (day_date(56), 4, day_timestamp(56), -6, 50, 200),
        (day_date(57), 4, day_timestamp(56), 0, 50, 200),
    }


def test_compaction_writes_full_rows_partitioned_by_date_and_topic(spark, lake):
    order = make_log_row(ORDERS, day_timestamp(1))
    payment = make_log_row(PAYMENTS, day_timestamp(2))
    compacted_df = upkeep.compact_log(
        make_log_df(spark, [order, order | {"ingestion_date": day_date(3)}, payment]),
        lake,
    )
    dedup_stats = [
        {"copies": 2, "last_ingestion_date": day_date(3)},
        {"copies": 1, "last_ingestion_date": day_date(2)},
    ]
    assert_same_rows(
        collect_records(compacted_df),
        [order | dedup_stats[0], payment | dedup_stats[1]],
    )
    assert sorted(Path(file).parts[-3:-1] for file in compacted_df.inputFiles()) == [
        ("ingestion_date=2024-01-01", "topic_name=orders_events"),
        ("ingestion_date=2024-01-02", "topic_name=payments_events"),
    ]


def test_quarantine_stores_unparseable_payloads_unchanged(spark, lake):
    invalid_rows = [
        make_log_row(ORDERS, event_id=make_uuid(1), quantity=1.5, unit_price="x"),
        make_log_row(USERS, payload=" {broken "),
    ]
    upkeep.quarantine_unreadable(
        make_log_df(spark, [*invalid_rows, make_log_row(ORDERS, quantity="2")]), lake
    )
    quarantined_df = (
        lake.table("quarantine.unreadable_events")
        .read()
        .select("bad_fields", "payload")
    )
    assert dict(quarantined_df.collect()) == {
        "quantity,unit_price": invalid_rows[0]["payload"],
        "$": " {broken ",
    }
