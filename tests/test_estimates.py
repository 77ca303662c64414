"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest

from tests.oracle import collect_records
from tillflow.analytics import buyers
from tillflow.analytics.traffic import MONITORED_KEYS
from tillflow.queries import analyses
from tillflow.sources.exports import read_log
from tillflow.topics import EVENT_TOPICS


@pytest.fixture(params=["large_sample", "messy"])
def export(request):
    return request.getfixturevalue(request.param)


def test_approx_active_buyers(spark, export):
    sql = """SELECT event_timestamp::DATE AS day, list(user_id) AS users
        FROM staged_orders WHERE user_id IS NOT NULL GROUP BY day"""
    users_by_day = {
        row["day"]: row["users"] for row in export.select(sql, "staged_orders")
    }

    def expected_buyer_count(end_date, window_days):
        count = len(
            {
                user
                for day in users_by_day
                if 0 <= (end_date - day).days < window_days
                for user in users_by_day[day]
            }
        )
        return pytest.approx(count, rel=0.05, abs=2)

    rows = collect_records(analyses.approx_active_buyers(spark, export.data_dir))
    assert {row["date_day"]: row["order_events"] for row in rows} == {
        day: len(user_ids) for day, user_ids in users_by_day.items()
    }
    for row in rows:
        for window_days in (1, 7, 28):
            assert row[f"buyers_{window_days}d"] == expected_buyer_count(
                row["date_day"], window_days
            )

    sketches = buyers.daily_buyer_sketches(read_log(spark, export.data_dir))
    assert buyers.estimate_distinct_buyers(
        sketches, date(2024, 1, 11), date(2024, 1, 20)
    ) == expected_buyer_count(date(2024, 1, 20), 10)
    assert (
        buyers.estimate_distinct_buyers(sketches, date(1990, 1, 1), date(1990, 1, 2))
        == 0
    )


def test_approx_ingest_delay(spark, export):
    sql = """SELECT topic_name, ingestion_date, list(epoch_us(ingestion_ts) - epoch_us(event_timestamp)) AS delays
        FROM events_raw GROUP BY ALL"""
    delays_by_group = {
        (row["topic_name"], row["ingestion_date"]): row["delays"]
        for row in export.select(sql)
    }
    for row in collect_records(analyses.approx_ingest_delay(spark, export.data_dir)):
        delays = delays_by_group.pop((row["topic_name"], row["ingestion_date"]))
        assert (row["events"], row["max_micros"]) == (len(delays), max(delays))
        assert (
            min(delays)
            <= row["p50_micros"]
            <= row["p95_micros"]
            <= row["p99_micros"]
            <= max(delays)
        )
        for percentile in (50, 95, 99):
            estimate = row[f"p{percentile}_micros"]
            assert (
                fmean(delay < estimate for delay in delays) <= percentile / 100 + 0.005
            )
            assert (
                fmean(delay <= estimate for delay in delays) >= percentile / 100 - 0.005
            )
    assert not delays_by_group


def test_approx_hot_keys(spark, export):
    hot_keys_by_field = defaultdict(dict)
    for row in collect_records(analyses.approx_hot_keys(spark, export.data_dir)):
        hot_keys_by_field[row["topic_name"], row["field_name"]][row["key_value"]] = row

    for topic in EVENT_TOPICS:
        events = export.result(f"staged_{topic.entity}")
        for field in set(MONITORED_KEYS) & set(topic.field_names):
            counts = Counter(
                event[field] for event in events if event[field] is not None
            )
            hot_keys, total = (
                hot_keys_by_field.pop((topic.name, field), {}),
                counts.total(),
            )
            assert {
                value for value, count in counts.items() if count >= 0.004 * total
            } <= set(hot_keys)
            for value, row in hot_keys.items():
                assert counts[value] >= 0.003 * total and row["total_events"] == total
                assert abs(row["estimated_events"] - counts[value]) <= 0.001 * total
    assert not hot_keys_by_field
