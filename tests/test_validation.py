"""Tests for message validation, staging of ingested payloads and alert rules."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    MISSING,
    RawJson,
    day_timestamp,
    make_payload,
    make_log_df,
    make_log_row,
    make_message,
    make_message_df,
)
from tests.oracle import collect_records
from tillflow.operators import alerts, staging, validation
from tillflow.topics import (
    EVENT_TOPICS,
    INVENTORY,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SHIPPING,
    USERS,
)


def align_by_offset(df, cases):
    rows_by_offset = {row["msg_offset"]: row for row in collect_records(df)}
    return [rows_by_offset.get(message["msg_offset"]) for message, _ in cases]


def test_reports_first_violation_per_field(spark):
    # All of these messages are synthetic, and most are intentionally invalid.
    cases = [
        (make_message(ORDERS, quantity=RawJson("1.0"), extra={"quantity": 0}), ""),
        (
            make_message(
                ORDERS, value=make_payload(ORDERS, quantity=0)[:-1] + ', "quantity": 2}'
            ),
            "",
        ),
        (make_message(USERS, city=MISSING, email="nope", signup_ts=""), ""),
        (
            make_message(USERS, full_name='"null": 1, \\', city="null", country="true"),
            "",
        ),
        (
            make_message(SHIPPING, shipped_timestamp=None, estimated_delivery_date=""),
            "",
        ),
        (make_message(ORDERS, quantity=MISSING, QUANTITY=1), "quantity:required"),
        (make_message(ORDERS, quantity=None), "quantity:type"),
        (make_message(ORDERS, quantity="1"), "quantity:type"),
        (make_message(ORDERS, quantity=True), "quantity:type"),
        (make_message(ORDERS, quantity=0.5), "quantity:type"),
        (make_message(ORDERS, quantity=0), "quantity:minimum"),
        (make_message(ORDERS, quantity=2**31), "quantity:format"),
        (
            make_message(ORDERS, order_id=7, currency="usd"),
            "order_id:type,currency:enum",
        ),
        (
            make_message(ORDERS, order_id="7", user_id="[1]", product_id='"Infinity"'),
            "",
        ),
        (make_message(ORDERS, order_id=RawJson("-1e400")), "order_id:type"),
        (
            make_message(ORDERS, user_id=[1], product_id=False),
            "user_id:type,product_id:type",
        ),
        (
            make_message(SHIPPING, estimated_delivery_date=None),
            "estimated_delivery_date:type",
        ),
        (make_message(SHIPPING, shipped_timestamp=7), "shipped_timestamp:type"),
        (make_message(PAYMENTS, amount=-0.001), "amount:minimum"),
        (make_message(PAYMENTS, amount=1e10), "amount:format"),
        (make_message(PAYMENTS, amount=RawJson("1e400")), "amount:format"),
        (make_message(PAYMENTS, event_id="7"), "event_id:format"),
        (make_message(PAYMENTS, event_timestamp=""), "event_timestamp:format"),
        (make_message(USERS, city=None), "city:type"),
        (
            make_message(PRODUCTS, is_active="true", schema_version=1),
            "schema_version:type,is_active:type",
        ),
        (make_message(ORDERS, value="[1]"), "$:object"),
        (make_message(ORDERS, value="null"), "$:object"),
        (make_message(ORDERS, value=make_payload(ORDERS) + " x"), "$:json"),
        (make_message(ORDERS, total_amount=RawJson("NaN")), "$:json"),
        (make_message(ORDERS, value=None), "$:json"),
        (make_message(ORDERS, value=b'{"a": "\xc3"}'), "$:utf8"),
    ]
    validated_df = validation.validate(
        make_message_df(spark, [message for message, _ in cases])
    )
    assert [row["violations"] for row in align_by_offset(validated_df, cases)] == [
        expected for _, expected in cases
    ]


def test_field_types_are_consistent_across_topics():
    fields = {field for topic in EVENT_TOPICS for field in topic.declared_fields}
    assert len({(field.name, field.kind) for field in fields}) == len(
        {field.name for field in fields}
    )


def test_event_is_late_only_when_delay_exceeds_30_minutes(spark):
    threshold = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    cases = [
        (
            make_message(ORDERS, day_timestamp(2), arrived=day_timestamp(2) + delay),
            delay > threshold,
        )
        for delay in (-threshold, threshold, threshold + epsilon)
    ]
    delays_df = validation.arrival_delays(
        validation.validate(make_message_df(spark, [message for message, _ in cases]))
    )
    assert [row["is_late"] for row in align_by_offset(delays_df, cases)] == [
        False,
        False,
        True,
    ]


def test_staging_defaults_missing_values_but_not_malformed_values(spark):
    log_df = make_log_df(
        spark,
        [
            make_log_row(
                ORDERS,
                payload='{"order_id": 7, "quantity": null, "unit_price": "-2.345", "currency": " usd"}',
            ),
            make_log_row(ORDERS, quantity=1.5, total_amount="n/a"),
            make_log_row(ORDERS, payload="[]"),
            make_log_row(USERS, is_active=MISSING, signup_ts=""),
            make_log_row(PRODUCTS, is_active=MISSING),
        ],
    )
    (order,) = collect_records(
        staging.stage_events(log_df, ORDERS).select(*ORDERS.field_names)
    )
    assert list(order.values()) == [
        "7",
        None,
        None,
        1,
        Decimal("-2.35"),
        0,
        " usd",
        "PLACED",
    ]
    assert staging.stage_events(log_df, USERS).select(
        "is_active", "signup_ts"
    ).collect() == [(False, None)]
    assert staging.stage_events(log_df, PRODUCTS).first().is_active
    assert {
        row.bad_fields for row in staging.find_unreadable_events(log_df).collect()
    } == {"quantity,total_amount", "$"}


def test_selects_latest_parseable_event_without_merging_fields(spark):
    log_df = make_log_df(
        spark,
        [
            make_log_row(USERS, day_timestamp(2), city=None),
            make_log_row(
                USERS,
                day_timestamp(1),
                landed=day_timestamp(9),
                city="Older, but landed later",
            ),
            make_log_row(
                USERS, day_timestamp(3), is_active="maybe", city="Newer, but unreadable"
            ),
        ],
    )
    entities_df, malformed_df = staging.split_by_readability(
        staging.sift(log_df, USERS)
    )
    assert [row.city for row in staging.get_latest_events(log_df, USERS).collect()] == [
        None
    ]
    assert [row.city for row in entities_df.collect()] == [None]
    assert (
        malformed_df.collect()
        == staging.find_unreadable_events(log_df, (USERS,)).collect()
    )


def test_fraud_rule(spark):
    cases = [
        (make_message(PAYMENTS, amount=999.999), None),
        (make_message(PAYMENTS, amount=RawJson("999.99999999999999999")), None),
        (make_message(PAYMENTS, amount=MISSING), None),
        (make_message(PAYMENTS, amount=1000), Decimal(50)),
        (
            make_message(
                PAYMENTS, amount="1000", payment_method="PAYPAL", currency="??"
            ),
            Decimal(60),
        ),
        (make_message(PAYMENTS, amount=1000.5), Decimal("50.02")),
        (
            make_message(PAYMENTS, amount=1800, payment_method="NET_BANKING"),
            Decimal("99.9"),
        ),
        (make_message(PAYMENTS, amount=1e10), "amount"),
        (make_message(PAYMENTS, amount=None), "amount"),
        (make_message(PAYMENTS, amount=2000, event_id="7"), "event_id"),
        (make_message(PAYMENTS, value="{bad"), "json"),
    ]
    results = align_by_offset(
        alerts.screen_payments(
            make_message_df(spark, [message for message, _ in cases])
        ),
        cases,
    )
    assert [row and (row["skip_reason"] or row["risk_score"]) for row in results] == [
        expected for _, expected in cases
    ]


def test_fraud_threshold_is_configurable(spark):
    messages_df = make_message_df(spark, [make_message(PAYMENTS, amount=300)])
    alert = alerts.screen_payments(messages_df, threshold=250).first()
    assert (alert.risk_score, alert.reason) == (60, "Payment above threshold 250.0")
    with pytest.raises(ValueError):
        alerts.screen_payments(messages_df, threshold=0)


def test_low_stock_rule(spark):
    level_cases = [
        (15, 15),
        (16, None),
        (15.9, 15),
        (-0.9, 0),
        (MISSING, 0),
        ("7", 7),
        (True, 1),
        (RawJson("1e1"), 10),
    ]
    level_cases += [
        (RawJson("15.99999999999999999999"), 15),
        *[(level, "stock_level") for level in (None, "7.5", -(2**40))],
    ]
    cases = [
        (make_message(INVENTORY, stock_level=level), expected)
        for level, expected in level_cases
    ]
    cases.append((make_message(INVENTORY, stock_level=1, sku=None), "sku"))
    results = align_by_offset(
        alerts.screen_stock_readings(
            make_message_df(spark, [message for message, _ in cases])
        ),
        cases,
    )
    assert [row and (row["skip_reason"] or row["stock_level"]) for row in results] == [
        expected for _, expected in cases
    ]
