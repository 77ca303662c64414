"""Check that queries expressible in SQL exactly match their reference results on the sample and messy datasets."""

from __future__ import annotations

import inspect
import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from tests.oracle import assert_same_rows, collect_records
from tillflow.queries import (
    analyses,
    ingestion,
    merges,
    predictions,
    quality,
    streams,
    warehouse,
)

QUERIES = {
    name: function
    for module in (
        ingestion,
        streams,
        warehouse,
        merges,
        quality,
        analyses,
        predictions,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and name[0] != "_"
    and "spark" in inspect.signature(function).parameters
}

# Query name -> (reference SQL statement for the other columns, generated ID column, table of existing IDs).
QUERIES_WITH_GENERATED_IDS = {
    "fraud_alert_stream": ("fraud_alerts", "alert_id", None),
    "inventory_alert_stream": ("stock_alerts", "alert_id", None),
    "metrics_monitor_stream": ("minute_readings", "metric_id", "stored_metrics"),
    "daily_kpis": ("load_kpis", "metric_id", "stored_metrics"),
    "merge_dim_users": ("standing_dim_users", "user_sk", "stored_users"),
    "merge_dim_products": ("standing_dim_products", "product_sk", "stored_products"),
}

ON_BOTH_EXPORTS = pytest.mark.parametrize("export", ["sample", "messy"], indirect=True)


def run(name, spark, export):
    """Run a query and collect its rows. Streams read one file per batch, so the messy export arrives in three out-of-order batches."""
    options = (
        {"batch_size": 1}
        if "batch_size" in inspect.signature(QUERIES[name]).parameters
        else {}
    )
    return collect_records(QUERIES[name](spark, export.data_dir, **options))


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run the selected tests' queries in a thread pool, since a single query mostly waits on tables this small."""
    pool, futures = ThreadPoolExecutor(4), {}
    for test in request.session.items:
        if test.module is request.module and "rows" in test.fixturenames:
            params = test.callspec.params
            futures[test.nodeid] = pool.submit(
                run, params["name"], spark, request.getfixturevalue(params["export"])
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def export(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(request, running_queries):
    """Return the result of the current test's query ``name`` on its ``export``."""
    return running_queries.pop(request.node.nodeid).result()


@ON_BOTH_EXPORTS
@pytest.mark.parametrize("name", ["dead_letter_routing"])
def test_dead_letters_include_payload_and_failure_reason(name, export, rows):
    assert_same_rows(
        rows, export.result("rejected_messages"), ignore=("failure_reason", "payload")
    )

    messages = export.result("messages")
    payloads = {
        (row["topic"], row["partition_no"], row["msg_offset"]): row["msg_value"]
        for row in messages
    }
    violations = {tuple(row.values()) for row in export.result("contract_violations")}
    for dead_letter in rows:
        position = (
            dead_letter["source_topic"],
            dead_letter["partition_no"],
            dead_letter["msg_offset"],
        )
        failure_class, field, rule = dead_letter["failure_reason"].split(":")
        assert (
            failure_class == dead_letter["failure_class"]
            and (*position, field, rule) in violations
        )
        assert (rule in ("utf8", "json", "format")) == (
            failure_class == "unexpected_error"
        )
        text = (
            None
            if payloads[position] is None
            else payloads[position].decode(errors="replace")
        )
        expected = (
            {"raw": text} if failure_class == "unexpected_error" else json.loads(text)
        )
        assert json.loads(dead_letter["payload"]) == expected
