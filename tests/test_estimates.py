"""Test sketch-based estimates against exact counts."""

import math

import pytest

from roadtally.analytics.fleet import (
    estimate_active_vehicles,
    build_daily_vehicle_sketches,
)
from roadtally.analytics.quality import estimate_feed_overlap, find_heavy_hitters
from tests.support import collect_rows


def approx_estimate(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_vehicle_sketch_size_is_bounded_for_large_fleet(spark):
    reports = spark.range(600_000).selectExpr(
        "string(id DIV 2) AS vclid", "concat('2024-01-0', 1 + id % 3) AS datetime"
    )
    sketches = build_daily_vehicle_sketches(reports)
    assert all(len(row["sketch"]) < 20_000 for row in collect_rows(sketches))
    [last_day] = collect_rows(
        estimate_active_vehicles(sketches).filter("datetime = '2024-01-03'")
    )
    assert (last_day["day_vehicles"], last_day["week_vehicles"]) == (
        approx_estimate(200_000),
        approx_estimate(300_000),
    )


def test_estimates_feed_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    def make_events(start_id, end_id, time_col, type_col):
        time_exprs = [
            f"timestamp_seconds(0) AS {name}" for name in (time_col, "received_at")
        ]
        other_exprs = [
            f"'HB' AS {type_col}",
            "'1970-01-01' AS datetime",
            "int(NULL) AS fault_count",
        ]
        return spark.range(start_id, end_id).selectExpr(
            "string(id) AS vclid", *time_exprs, *other_exprs
        )

    notifications = make_events(0, 300_000, "occurred_at", "type")
    packets = make_events(100_000, 500_000, "sent_at", "status")
    [row] = collect_rows(estimate_feed_overlap(notifications, packets))
    assert list(row.values())[1:] == [
        approx_estimate(count) for count in (300_000, 400_000, 500_000, 200_000)
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 50 = 0 THEN 'two percent' WHEN id % 70 = 1 THEN 'too few' ELSE string(id) END AS device_key"
    [row] = collect_rows(
        find_heavy_hitters(
            spark.range(700_000).selectExpr(
                key_expr, "timestamp_seconds(0) AS received_at"
            )
        )
    )
    assert (row["device_key"], row["messages"]) == (
        "two percent",
        pytest.approx(14_000, abs=3_500),
    )
