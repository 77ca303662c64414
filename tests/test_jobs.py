"""Test batch job results, quarantining, strict mode and retries on small, hand-verified event logs."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.builders import (
    MISSING,
    RawJson,
    add_export_file,
    day_timestamp,
    make_payload,
    make_df,
    make_log_df,
    make_log_row,
    make_message,
    make_message_df,
    make_uuid,
)
from tests.faults import stopped_before_writing
from tests.oracle import assert_same_rows, collect_records
from tests.stages import finished_stages
from tillflow.operators import marts
from tillflow.operators.arrivals import log_rows
from tillflow.operators.constraints import ConstraintViolationError
from tillflow.operators.star import build_silver
from tillflow.operators.validation import validate
from tillflow.plans.catalog import register_models
from tillflow.plans.catch_up import CurrentState, changed_log_rows
from tillflow.plans.clean_load import clean_table, load_clean_tables
from tillflow.plans.erasure import erase_closed_accounts
from tillflow.plans.gate import validate_and_publish
from tillflow.plans.loads import build_load_report, quarantine_table
from tillflow.plans.operation import log_as_of, run_scheduled_pipeline
from tillflow.plans.quality import check_freshness
from tillflow.plans.reconcile import reconcile_star_schemas
from tillflow.plans.refresh import (
    preview_star,
    read_published_models,
    refresh_warehouse,
)
from tillflow.plans.replay import replay_dead_letters
from tillflow.plans.star_load import extend_calendar, load_star, star_table
from tillflow.sources.brokers import FolderBroker
from tillflow.sources.bronze import dead_letter_table, log_table, scan_log
from tillflow.sources.lake import Lake
from tillflow.sources.metric_store import MetricTable
from tillflow.streaming.ingest import start_ingestion
from tillflow.topics import ORDERS, PAYMENTS, PRODUCTS, SHIPPING, USERS

CONSISTENT_ROWS = [
    make_log_row(USERS),
    make_log_row(PRODUCTS),
    make_log_row(ORDERS, day_timestamp(1)),
    make_log_row(
        ORDERS, day_timestamp(2), quantity=2, total_amount=100, order_status="CONFIRMED"
    ),
    make_log_row(PAYMENTS, day_timestamp(2), payment_id="PAY-1", amount=60),
    make_log_row(PAYMENTS, day_timestamp(2), payment_id="PAY-2", amount=40),
    make_log_row(SHIPPING, day_timestamp(2)),
]
_ORPHAN_KEYS = {"order_id": "ORD-2", "user_id": "USR-2"}
ROWS_WITH_ORPHANS = [
    *CONSISTENT_ROWS,
    make_log_row(
        ORDERS,
        day_timestamp(2),
        **_ORPHAN_KEYS,
        product_id="PRD-2",
        quantity=5,
        total_amount=75,
        order_status="CANCELLED",
    ),
    make_log_row(
        PAYMENTS, day_timestamp(2), **_ORPHAN_KEYS, payment_id="PAY-3", amount=75
    ),
    make_log_row(
        PAYMENTS,
        day_timestamp(3),
        **_ORPHAN_KEYS,
        payment_id="PAY-3",
        amount=75,
        payment_status="REFUNDED",
    ),
    make_log_row(
        PAYMENTS, day_timestamp(3), payment_id="PAY-4", order_id="ORD-9", amount=1500
    ),
    make_log_row(PAYMENTS, day_timestamp(3), payment_id="PAY-5", amount="n/a"),
]


def values(df, *columns):
    return sorted(map(tuple, df.select(*columns or df.columns).collect()))


def test_refresh_replaces_published_models_atomically(spark, lake):
    models = refresh_warehouse(
        make_log_df(spark, ROWS_WITH_ORPHANS), lake, day_timestamp(15)
    )
    day = day_timestamp(2).date()
    assert values(models["daily_revenue"]) == [(day, 100, 1, 50)]
    assert values(models["customer_lifetime_value"]) == [
        ("USR-1", 100, 1, day, day),
        ("USR-2", None, 1, day, day),
    ]
    assert values(models["top_selling_products"]) == [
        ("PRD-1", "Lamp", 2, 100, 2),
        ("PRD-2", "PRD-2", 5, 75, 1),
    ]
    assert values(models["conversion_rate"]) == [
        ("USR-1", 1, 2, 200),
        ("USR-2", 1, 0, 0),
    ]
    assert ("USR-2@unknown.local",) in values(models["dim_users"], "email")
    assert values(
        models["dim_date"].filter("date_sk = 20240107"), "day_of_week", "is_weekend"
    ) == [(7, True)]
    assert (
        marts.top_customers(models["customer_lifetime_value"]).first().user_id
        == "USR-2"
    )
    assert models["stg_orders"].count() == 3
    assert values(
        lake.table("quarantine.unreadable_payments").read(), "bad_fields"
    ) == [("amount",)]

    smaller_log_df = make_log_df(spark, CONSISTENT_ROWS)
    with stopped_before_writing("gold.fact_orders"):
        refresh_warehouse(smaller_log_df, lake, day_timestamp(15))
    assert read_published_models(lake)["fact_orders"].count() == 2
    register_models(lake)
    assert spark.table("gold.fact_orders").count() == 2

    refresh_warehouse(smaller_log_df, lake, day_timestamp(15))
    new_session = spark.newSession()
    register_models(Lake(new_session, lake.root))
    expected_by_query = {
        "select order_id from gold.fact_orders": [("ORD-1",)],
        "select count(*) from bronze.stg_payments join silver.silver_orders using (order_id)": [
            (2,)
        ],
        "select * from gold.daily_revenue order by date_day desc limit 10": [
            (day, 100, 1, 50)
        ],
        "select * from gold.customer_lifetime_value order by lifetime_value desc": [
            ("USR-1", 100, 1, day, day)
        ],
        "select * from gold.top_selling_products limit 10": [
            ("PRD-1", "Lamp", 2, 100, 1)
        ],
        "select * from gold.conversion_rate limit 10": [("USR-1", 1, 2, 200)],
    }
    assert {
        query: new_session.sql(query).collect() for query in expected_by_query
    } == expected_by_query


def test_duplicate_sku_is_rejected_until_existing_product_releases_it(spark, lake):
    def load(rows, run_time, **options):
        (result,) = load_clean_tables(
            make_log_df(spark, rows), lake, run_time, topics=[PRODUCTS], **options
        )
        return values(clean_table(lake, PRODUCTS).read(), "product_id", "sku"), values(
            result.refused, "violations"
        )

    events = [make_log_row(PRODUCTS, day_timestamp(1), product_id="A", sku="X")]
    assert load(events, day_timestamp(2)) == ([("A", "X")], [])
    events += [
        make_log_row(PRODUCTS, day_timestamp(2), product_id="A", sku="Y"),
        make_log_row(PRODUCTS, day_timestamp(2), product_id="B", sku="X"),
    ]
    events += [
        make_log_row(PRODUCTS, day_timestamp(2), product_id="C", unit_price="n/a")
    ]

    with pytest.raises(ConstraintViolationError) as exc_info:
        load(events, day_timestamp(3), strict=True)
    assert values(exc_info.value.refused["products_clean"], "product_id") == [("B",)]
    assert values(clean_table(lake, PRODUCTS).read(), "sku") == [("X",)]
    assert quarantine_table(lake, "products_clean_unreadable").read().count() == 1

    assert (
        load(events, day_timestamp(3))
        == load(events, day_timestamp(3))
        == ([("A", "Y")], [("sku:unique",)])
    )
    assert load(events, day_timestamp(4)) == ([("A", "Y"), ("B", "X")], [])


def test_settled_rows_are_reparsed_only_on_insert_or_update_before_cutoff(spark, lake):
    def load(rows, run_time, settled_before):
        (result,) = load_clean_tables(
            make_log_df(spark, rows),
            lake,
            run_time,
            topics=[USERS],
            settled_before=settled_before,
        )
        return [city for (city,) in values(result.rows, "city")], lake.table(
            "state.settled_users"
        ).next_load_number() - 1

    settled_rows = [
        make_log_row(USERS, day_timestamp(1), city="Settled"),
        make_log_row(USERS, day_timestamp(1), is_active="maybe"),
    ]
    recent_fields = {
        "landed": day_timestamp(2.1),
        "event_id": make_uuid(1),
        "city": "Recent",
    }
    assert load(
        [*settled_rows, make_log_row(USERS, day_timestamp(2), **recent_fields)],
        day_timestamp(2.2),
        day_timestamp(2),
    ) == (["Recent"], 1)
    assert load(
        [*settled_rows, make_log_row(USERS, day_timestamp(0), **recent_fields)],
        day_timestamp(2.3),
        day_timestamp(2),
    ) == (["Settled"], 1)

    late_fields = {"event_id": make_uuid(2), "user_id": "USR-2"}
    assert load(
        [
            *settled_rows,
            make_log_row(USERS, day_timestamp(1.5), **late_fields, city="Late"),
        ],
        day_timestamp(2.4),
        day_timestamp(2),
    ) == (["Late", "Settled"], 2)
    assert load(
        [
            *settled_rows,
            make_log_row(USERS, day_timestamp(1.5), **late_fields, city="Fixed"),
        ],
        day_timestamp(3),
        day_timestamp(2),
    ) == (["Fixed", "Settled"], 3)
    assert load(
        [
            *settled_rows,
            make_log_row(USERS, day_timestamp(1.5), **late_fields, city="Again"),
        ],
        day_timestamp(4),
        None,
    ) == (["Again", "Settled"], 3)
    assert quarantine_table(lake, "users_clean_unreadable").read().count() == 1


def test_interrupted_loads_match_full_refresh_after_retry(spark, lake):
    log_df = make_log_df(spark, CONSISTENT_ROWS)
    run_time = day_timestamp(2.9)
    with stopped_before_writing("clean.payments_clean"):
        load_clean_tables(log_df, lake, run_time)
    assert build_load_report(load_clean_tables(log_df, lake, run_time)).groupBy().sum(
        "inserted", "updated"
    ).first() == (6, 0)

    with stopped_before_writing("star.fact_payments"):
        load_star(lake, lake, run_time)
    surrogate_keys = values(star_table(lake, USERS).read(), "user_sk")
    report = values(build_load_report(load_star(lake, lake, run_time, strict=True)))
    assert (
        report == values(build_load_report(load_star(lake, lake, run_time)))
        and ("fact_payments", 2, 0, 0, 2) in report
    )
    assert values(star_table(lake, USERS).read(), "user_sk") == surrogate_keys
    kpis = values(MetricTable(lake).read(), "metric_name", "metric_value")
    assert kpis == [("daily_orders", 1), ("daily_revenue", 100)]
    assert reconcile_star_schemas(preview_star(log_df, run_time), lake).collect() == []
    assert extend_calendar(lake, day_timestamp(3.9)).rows.count() == 732


def test_foreign_key_violation_aborts_all_fact_loads_in_strict_mode(spark, lake):
    orphan = make_log_row(SHIPPING, shipment_id="SHP-9", order_id="ORD-9")
    load_clean_tables(
        make_log_df(spark, [*CONSISTENT_ROWS, orphan]), lake, day_timestamp(5)
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        load_star(lake, lake, day_timestamp(5), strict=True)
    rejected_df = exc_info.value.refused["fact_shipping"]
    assert values(rejected_df, "shipment_id", "violations") == [
        ("SHP-9", "order_id:foreign_key")
    ]
    assert not any(
        star_table(lake, topic).exists() for topic in (ORDERS, PAYMENTS, SHIPPING)
    )


def test_validate_and_publish_is_all_or_nothing(spark, lake):
    violations_df = validate_and_publish(
        make_log_df(spark, ROWS_WITH_ORPHANS), lake, standing={}
    )
    assert values(violations_df, "entity_id", "column_name") == [
        ("ORD-2", "product_id"),
        ("ORD-2", "user_id"),
        ("PAY-3", "order_id"),
        ("PAY-4", "order_id"),
    ]
    assert not lake.table("verified.users").exists()

    assert validate_and_publish(
        make_log_df(spark, CONSISTENT_ROWS), lake, standing={}
    ).isEmpty()
    assert lake.table("verified.payments").read().count() == 2


def test_incremental_update_matches_full_rebuild(spark, lake):
    ingestion_ts = day_timestamp(9)
    log_table(lake).seed(
        make_log_df(
            spark,
            [
                make_log_row(ORDERS, day_timestamp(2), order_id="rewound"),
                make_log_row(
                    ORDERS,
                    day_timestamp(3),
                    landed=ingestion_ts,
                    event_id=make_uuid(1),
                    order_id="rewound",
                    order_status="CANCELLED",
                ),
                make_log_row(
                    ORDERS,
                    day_timestamp(3),
                    landed=ingestion_ts,
                    event_id=make_uuid(2),
                    order_id="renamed",
                ),
                make_log_row(
                    ORDERS,
                    day_timestamp(3),
                    landed=ingestion_ts,
                    event_id=make_uuid(3),
                    order_id="resent",
                ),
                make_log_row(
                    ORDERS,
                    day_timestamp(3),
                    landed=ingestion_ts,
                    event_id=make_uuid(4),
                    order_id=None,
                ),
            ],
        )
    )
    corrections = [
        make_message(
            ORDERS,
            day_timestamp(1),
            arrived=ingestion_ts,
            event_id=make_uuid(1),
            order_id="rewound",
            order_status="CANCELLED",
        ),
        make_message(
            ORDERS,
            day_timestamp(3),
            arrived=ingestion_ts,
            event_id=make_uuid(2),
            order_id="new name",
        ),
        make_message(
            ORDERS,
            day_timestamp(3),
            arrived=ingestion_ts,
            event_id=make_uuid(3),
            order_id="resent",
        ),
        make_message(
            ORDERS,
            day_timestamp(1),
            arrived=ingestion_ts,
            event_id=make_uuid(4),
            order_id="resent",
        ),
    ]
    order_state = CurrentState(lake, ORDERS)
    incoming_df = log_rows(validate(make_message_df(spark, corrections)))
    order_state.rebuild(scan_log(lake))
    changed_df = changed_log_rows(
        scan_log(lake), log_table(lake).upsert(incoming_df, "corrections"), ORDERS
    )

    with stopped_before_writing("current.orders"):
        order_state.catch_up(changed_df, "corrections")
    changes = dict(
        order_state.catch_up(changed_df, "corrections")
        .select("order_id", "change_type")
        .collect()
    )
    assert changes == {
        "rewound": "update",
        "renamed": "delete",
        "new name": "insert",
        None: "delete",
    }
    assert_same_rows(
        collect_records(order_state.read()),
        collect_records(build_silver(scan_log(lake), ORDERS)),
    )


def test_replay_reingests_repaired_dead_letters_and_quarantines_unrepairable_ones(
    spark, lake, tmp_path
):
    # Synthetic dead letters: one repairable, one unrepairable, and one whose event was already ingested.
    note = {"currency": " eur", "share": 0.1}
    payloads = [
        make_payload(
            PAYMENTS, event_id=make_uuid(1), amount="12.50", currency=" eur", note=note
        ),
        make_payload(PAYMENTS, event_id=make_uuid(2), amount="twelve"),
        make_payload(PAYMENTS, event_id=make_uuid(3).upper(), amount="1"),
    ]
    envelope = {
        "event_timestamp": day_timestamp(2),
        "source_topic": PAYMENTS.name,
        "failure_reason": "schema_validation:",
    }
    dead_letters_df = make_df(
        spark, "dead_letters", [envelope | {"payload": payload} for payload in payloads]
    )
    broker = FolderBroker(str(tmp_path / "topics"))
    log_df = make_log_df(spark, [make_log_row(PAYMENTS, event_id=make_uuid(3))])

    recovered_df = replay_dead_letters(dead_letters_df, log_df, broker, lake)
    assert values(recovered_df, "event_id", "repaired_fields") == [
        (make_uuid(1), "amount,currency")
    ]
    assert values(lake.table("quarantine.dead_letters").read(), "payload") == [
        (payloads[1],)
    ]

    start_ingestion(broker, lake).awaitTermination()
    event = json.loads(scan_log(lake).first().payload)
    assert (event["amount"], event["currency"], event["note"]) == (
        Decimal("12.5"),
        "EUR",
        note,
    )


def test_scheduled_pipeline_resumes_after_failure_and_shares_metrics_table(
    spark, lake, tmp_path
):
    def minute_timestamp(minutes):
        return day_timestamp(2.5) + timedelta(minutes=minutes)

    log_table(lake).seed(make_log_df(spark, CONSISTENT_ROWS))
    MetricTable(lake).seed(
        make_df(spark, "stored_metrics", [{"metric_id": 41, "metric_name": "imported"}])
    )
    payment = {"event_id": make_uuid(1), "payment_id": "PAY-3"}
    invalid_message = make_message(ORDERS, minute_timestamp(1), quantity=0)
    messages = [
        make_message(PAYMENTS, minute_timestamp(0), **payment, amount=5),
        make_message(PAYMENTS, minute_timestamp(1), **payment, amount=7),
    ]
    broker = FolderBroker(
        add_export_file(
            tmp_path,
            "topic_messages",
            [
                *messages,
                invalid_message,
                invalid_message,
                make_message(USERS, minute_timestamp(3)),
            ],
        )
    )

    with stopped_before_writing("star.fact_payments"):
        run_scheduled_pipeline(
            broker, lake, [minute_timestamp(1), minute_timestamp(2.5)]
        )
    run_scheduled_pipeline(broker, lake, [minute_timestamp(1), minute_timestamp(2.5)])

    metrics = MetricTable(lake).read().orderBy("metric_timestamp").collect()
    series = {}
    for row in metrics:
        series.setdefault(row.metric_name, []).append(row.metric_value)
    assert series == {
        "imported": [None],
        "events_processed_per_minute": [1, 3, 0, 1],
        "lag_monitoring_simulation": [599, 597, 600, 599],
        "failed_events": [0, 1, 1, 1],
        "total_revenue": [0, 105, 107, 107],
        "daily_revenue": [105, 107],
        "daily_orders": [1, 1],
    }
    assert (
        len({row.metric_id for row in metrics if row.metric_id > 41})
        == len(metrics) - 1
    )


def test_collecting_log_as_of_does_not_reshuffle(spark, lake):
    log_table(lake).seed(
        make_log_df(
            spark,
            [
                make_log_row(USERS, day_timestamp(1), city="Old"),
                make_log_row(USERS, day_timestamp(2), event_id=make_uuid(1)),
            ],
        )
    )
    arrivals = [(2.1, 1, "Fixed"), (2.2, 2, "Single"), (2.6, 2, "Too late")]
    messages = [
        make_message(
            USERS, day_timestamp(day), event_id=make_uuid(event_number), city=city
        )
        for day, event_number, city in arrivals
    ]
    log_table(lake).upsert(
        log_rows(validate(make_message_df(spark, messages))), "batch"
    )

    log_df = log_as_of(lake, day_timestamp(2.5))
    with finished_stages(spark) as stages:
        assert sorted(json.loads(row.payload)["city"] for row in log_df.collect()) == [
            "Fixed",
            "Old",
            "Single",
        ]
    assert stages and not any(stage.shuffleWriteRecords() for stage in stages)


def test_load_does_not_shuffle_overwritten_values(spark, lake):
    cities = {f"USR-{i}": random.Random(i).randbytes(10_000).hex() for i in range(100)}
    initial_rows = [
        make_log_row(USERS, user_id=user_id, city=city)
        for user_id, city in cities.items()
    ]
    load_clean_tables(
        make_log_df(spark, initial_rows), lake, day_timestamp(2), topics=[USERS]
    )

    updated_cities = {user_id: "Testville" for user_id in cities if user_id != "USR-0"}
    updated_rows = [
        make_log_row(USERS, user_id=user_id, city=city)
        for user_id, city in updated_cities.items()
    ]
    with finished_stages(spark) as stages:
        (result,) = load_clean_tables(
            make_log_df(spark, updated_rows), lake, day_timestamp(3), topics=[USERS]
        )
    assert dict(values(result.rows, "user_id", "city")) == cities | updated_cities
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(map(len, cities.values())) / 10
    )


def test_erasure_removes_only_pii_of_closed_accounts(spark, lake):
    events = [
        make_log_row(
            USERS,
            day_timestamp(1),
            event_id=make_uuid(1),
            signup_ts="never",
            extra=RawJson('{"city": [1.10, 1e400, "2"]}'),
        ),
        make_log_row(USERS, day_timestamp(2), event_id=make_uuid(2), is_active="false"),
        make_log_row(
            USERS,
            day_timestamp(2),
            event_id=make_uuid(3),
            user_id="USR-10",
            is_active=MISSING,
        ),
        make_log_row(ORDERS, event_id=make_uuid(4)),
    ]
    user_fields = {
        "email": "someone@shop.example",
        "full_name": "Some One",
        "city": "Testville",
        "is_active": False,
    }
    users = [user_fields | {"user_id": user_id} for user_id in ("USR-10", "USR-2")]
    topic_payloads = [
        (USERS, "USR-1, USR-2"),
        (USERS, "USR-1, USR-2"),
        (USERS, "USR-10"),
        (ORDERS, "USR-1, USR-2"),
    ]
    dead_letters = [
        {"source_topic": topic.name, "payload": payload}
        for topic, payload in topic_payloads
    ]

    input_dfs = (
        make_log_df(spark, events),
        make_df(spark, "dead_letters", dead_letters),
        make_df(spark, "stored_users", users),
    )
    assert values(erase_closed_accounts(*input_dfs, lake)) == [
        ("USR-1", 2, 0, 2),
        ("USR-2", 0, 1, 2),
    ]

    tables = log_table(lake), dead_letter_table(lake), star_table(lake, USERS)
    output_dfs = [table.read() for table in tables]
    payloads = [payload for _, payload in values(output_dfs[0], "event_id", "payload")]
    assert payloads[2:] == [row["payload"] for row in events[2:]]
    for payload, row in zip(payloads[:2], events):
        expected = json.loads(row["payload"], parse_float=str) | {
            "email": "USR-1@unknown.local",
            "full_name": "USR-1",
        }
        assert expected.pop("city") and json.loads(payload, parse_float=str) == expected
    assert values(output_dfs[1], "source_topic", "payload") == [
        (ORDERS.name, "USR-1, USR-2"),
        (USERS.name, "USR-10"),
    ]
    assert values(output_dfs[2], "full_name", "city") == [
        ("Some One", "Testville"),
        ("USR-2", None),
    ]

    erase_closed_accounts(*output_dfs, lake)
    for before_df, table in zip(output_dfs, tables):
        assert_same_rows(collect_records(table.read()), collect_records(before_df))


def test_freshness_finds_latest_row_with_backdated_ingestion_date(spark, lake):
    backdated = make_log_row(ORDERS, day_timestamp(1), landed=day_timestamp(20.5)) | {
        "ingestion_date": day_timestamp(1).date()
    }
    log_table(lake).seed(
        make_log_df(spark, [backdated, make_log_row(ORDERS, day_timestamp(20))])
    )
    fresh, stale = (check_freshness(lake, day_timestamp(day)) for day in (20.5, 30.5))
    assert (fresh.status, fresh.age_seconds) == ("pass", 0)
    assert (stale.status, stale.age_seconds) == ("error", 10 * 86_400)
