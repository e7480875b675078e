"""Test skew-resistant operators against standard window functions and brute-force implementations.

Slices and size limits are kept small so that the test data exercises the skew handling.
"""

import cmath
import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roadtally.operators import components, lookup, polyline
from roadtally.operators.graphs import page_rank, shortest_paths
from roadtally.operators.kmeans import with_cluster
from roadtally.operators.least_squares import fit_least_squares
from roadtally.operators.medians import median_by_key
from roadtally.operators.ordered import (
    as_of_join,
    with_adjacent,
    with_nearby,
    with_row_number,
)
from roadtally.operators.runs import find_runs, sessionize
from roadtally.operators.slices import (
    SLICE_COLUMN,
    count_boundaries_below,
    compute_range_boundaries,
    slice_by_boundaries,
    slice_by_range,
    slice_by_time,
)
from tests.brute_force import (
    douglas_peucker,
    exact_page_rank,
    find_connected_components,
    group_by,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    get_query_plan,
    collect_rows,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("many_slices")


def window_by_key():
    return Window.partitionBy("key").orderBy("ts")


@pytest.fixture(scope="module")
def events(spark):
    """Return a skewed events DataFrame in which half of the rows have the key 'busy'."""
    rng, rows = random.Random(3), []
    for key, count in {"busy": 600, "calm": 300, "": 299, "single": 1}.items():
        gaps = rng.choices(
            [1, 599, 600, 601, 21_600, 100_000], [9, 9, 9, 2, 1, 0.3], k=count
        )
        rows += [
            (key, timestamp_at(seconds), seconds, rng.choice([1, 1, 1, 2, None]))
            for seconds in itertools.accumulate(gaps)
        ]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "key string, ts timestamp, seq bigint, x int"
    ).cache()


def test_hot_key_is_split_into_small_slices(events):
    for sliced_df in (
        slice_by_boundaries(events, "seq", compute_range_boundaries(events, "seq")),
        slice_by_range(events, ["key"], ["ts"]),
    ):
        assert (
            sliced_df.groupBy("key", SLICE_COLUMN)
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= events.count() / 5
        )


@pytest.mark.parametrize(
    "cuts", [[], [4], [-3, 0, 2, 5], list(range(-3, 4)), [-(2**63), 2**63 - 1]]
)
def test_count_boundaries_below_matches_linear_scan(spark, cuts):
    result = collect_sorted_tuples(
        spark.range(-5, 8).select("id", count_boundaries_below("id", cuts))
    )
    assert result == [
        (value, sum(boundary < value for boundary in cuts)) for value in range(-5, 8)
    ]


def test_with_adjacent_matches_lag_and_lead(events):
    result = with_adjacent(
        slice_by_time(events, "ts", 1_800),
        ["key"],
        "ts",
        previous=["x"],
        following=["seq"],
    )
    expected = events.withColumns(
        {
            "prev_x": F.lag("x").over(window_by_key()),
            "next_seq": F.lead("seq").over(window_by_key()),
        }
    )
    assert_same_rows(result.drop(SLICE_COLUMN), collect_rows(expected))


def test_with_nearby_matches_lag_and_lead_within_max_gap(events):
    def lag_within_gap(offset):
        return F.when(
            F.abs(F.col("seq") - F.lag("seq", offset).over(window_by_key())) <= 600,
            F.lag("x", offset).over(window_by_key()),
        )

    result = with_nearby(events, ["key"], "ts", 600, previous=["x"], following=["x"])
    assert_same_rows(
        result.drop(SLICE_COLUMN),
        collect_rows(
            events.withColumns(
                {"prev_x": lag_within_gap(1), "next_x": lag_within_gap(-1)}
            )
        ),
    )


def test_row_numbers_are_consecutive_across_slices(events):
    order_by = [F.desc("x"), "ts"]
    expected = events.withColumn(
        "no", F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_same_rows(
        with_row_number(events, ["key"], order_by, "no"), collect_rows(expected)
    )


def test_as_of_join_matches_latest_state_at_or_before_event(spark, events):
    states = events.filter("x = 2 AND key <> ''").selectExpr(
        "key", "ts AS since", "seq AS state"
    )
    states = states.union(spark.sql("SELECT 'single', NULL, -1"))
    states_by_key = group_by(collect_rows(states), "key")

    def get_latest_state(row):
        return max(
            (
                state["state"]
                for state in states_by_key[row["key"]]
                if state["state"] <= row["seq"]
            ),
            default=None,
        )

    expected = (row | {"state": get_latest_state(row)} for row in collect_rows(events))
    assert_same_rows(
        as_of_join(events, states, ["key"], "ts", "since").drop("since"), expected
    )


def naive_runs(events, constant_cols, max_gap):
    for rows in group_by(collect_rows(events.orderBy("ts")), "key").values():
        runs = [rows[:1]]
        for prev_row, row in itertools.pairwise(rows):
            if (
                max_gap
                and row["seq"] - prev_row["seq"] > max_gap
                or any(row[name] != prev_row[name] for name in constant_cols)
            ):
                runs.append([])
            runs[-1].append(row)
        for run in runs:
            summary = {
                "first_at": run[0]["ts"],
                "last_at": run[-1]["ts"],
                "rows": len(run),
            }
            yield {name: run[0][name] for name in ("key", *constant_cols)} | summary


@pytest.mark.parametrize("same, max_gap", [([], 600), (["x"], 600), (["x"], None)])
@pytest.mark.parametrize("slice_seconds", [60, 7_200])
def test_runs_are_merged_across_slices(events, same, max_gap, slice_seconds):
    result = find_runs(
        slice_by_time(events, "ts", slice_seconds),
        ["key"],
        "ts",
        same=same,
        max_gap=max_gap,
    )
    assert_same_rows(result, naive_runs(events, same, max_gap))


def test_sessionize_matches_runs_for_point_events(events):
    result = sessionize(events, ["key"], "ts", "ts", 600, {"rows": (F.sum, F.lit(1))})
    assert_same_rows(result, naive_runs(events, [], 600))


def test_sessionize_merges_nested_intervals(spark):
    intervals = [
        ("k", timestamp_at(start), timestamp_at(end))
        for start, end in [(0, 5_000), (1_000, 1_001), (5_600, 5_600), (6_201, 6_300)]
    ]
    result = sessionize(
        spark.createDataFrame(intervals, ["key", "a", "b"]), ["key"], "a", "b", 600
    )
    assert collect_sorted_tuples(result, "first_at", "last_at") == [
        (timestamp_at(0), timestamp_at(5_600)),
        (timestamp_at(6_201), timestamp_at(6_300)),
    ]


@pytest.mark.parametrize("column", ["seq", "x"])
def test_medians_are_exact(events, column):
    groups = group_by(collect_rows(events.dropna(subset=column)), "key")
    expected = (
        {"key": key, "m": statistics.median(row[column] for row in rows)}
        for key, rows in groups.items()
    )
    assert_same_rows(median_by_key(events, ["key"], column, "m"), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("limit", ["-1", "10b", "1KB"])
def test_lookup_is_broadcast_only_below_threshold(spark, events, settings, how, limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    lookup_df = spark.createDataFrame(
        [("busy", "B"), ("", None), ("absent", "A")], ["key", "name"]
    )
    joined_df = lookup.LookupTable(lookup_df, ["key"]).attach(events, how)
    assert ("Broadcast" in get_query_plan(joined_df)) == (limit == "1KB")
    assert_same_rows(joined_df, collect_rows(events.join(lookup_df, "key", how)))
    assert (
        joined_df.filter("key = 'busy'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_salted_lookup_distributes_duplicate_rows_across_partitions(spark):
    duplicates = spark.range(800).selectExpr("'busy' AS key")
    joined_df = lookup.LookupTable(
        spark.sql("SELECT 'busy' AS key, 1 AS extra"), ["key"]
    ).attach(duplicates)
    partition_sizes = [
        count
        for _, count in collect_sorted_tuples(
            joined_df.groupBy(F.spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 400


def test_connected_components_handle_long_chains_and_large_stars(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(components, "ARROW_BATCHES_PER_CHUNK", 1)
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    nodes = random.Random(1).sample(range(600), 600)
    edges = [
        *itertools.pairwise(nodes[:300]),
        *((nodes[300], other) for other in nodes[300:550]),
    ]
    adjacency = group_by(
        ({"a": a, "b": b} for edge in edges for a, b in (edge, edge[::-1])), "a"
    )
    expected_components = find_connected_components(
        nodes, lambda node: (edge["b"] for edge in adjacency[node])
    )
    result = components.with_component(
        spark.range(600), "id", spark.createDataFrame(edges, ["a", "b"]), "root"
    )
    assert collect_sorted_tuples(result) == sorted(
        (node, min(component))
        for component in expected_components
        for node in component
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1, 1)],
        [(0, 1, 1), (1, 0, 1)],
        [(node, node + 1, 1) for node in range(30)] + [(30, 10, 2), (30, 31, 1)],
    ],
    ids=["dangling", "pair", "chain into a ring"],
)
def test_page_rank_converges_to_fixed_point(spark, edges):
    scores = page_rank(spark.createDataFrame(edges, ["source", "target", "weight"]))
    assert dict(collect_sorted_tuples(scores)) == pytest.approx(
        exact_page_rank(edges), rel=1e-8
    )


def test_shortest_paths_break_ties_by_fewest_hops_then_smallest_predecessor(spark):
    chain = [(a, b, 1) for a, b in itertools.pairwise("sbcdefg")]
    edges = chain + [
        ("s", "g", 9),
        ("s", "a", 1),
        ("a", "c", 1),
        ("s", "d", 3),
        ("g", "s", 1),
        ("z", "s", 1),
    ]
    result = shortest_paths(
        spark.createDataFrame(edges, ["source", "target", "weight"]),
        spark.sql("SELECT 's' AS node"),
    )
    assert collect_sorted_tuples(result) == [
        ("a", 1, 1, "s"),
        ("b", 1, 1, "s"),
        ("c", 2, 2, "a"),
        ("d", 3, 1, "s"),
        ("e", 4, 2, "d"),
        ("f", 5, 3, "e"),
        ("g", 6, 4, "f"),
        ("s", 0, 0, None),
    ]


@pytest.mark.parametrize("task_limit", [60, 10_000])
def test_simplify_matches_douglas_peucker_regardless_of_task_limit(
    spark, monkeypatch, task_limit
):
    monkeypatch.setattr(polyline, "MAX_POINTS_PER_STRETCH", task_limit)
    rng = random.Random(2)
    lines = {
        "walk": list(
            itertools.accumulate(
                complex(rng.gauss(5, 30), rng.gauss(0, 30)) for _ in range(250)
            )
        ),
        "loop": [cmath.rect(900, step % 100 / 16) for step in range(101)],
        "straight": [complex(step, 0) for step in range(100)],
        "parked": [5j] * 70,
        "point": [1j],
    }
    rows = [
        (name, index, point.real, point.imag)
        for name, line in lines.items()
        for index, point in enumerate(line)
    ]
    simplified_df = polyline.simplify(
        spark.createDataFrame(rows, ["name", "place", "x", "y"]), ["name"], "place", 50
    )
    expected = [
        (name, index)
        for name, line in lines.items()
        for index in douglas_peucker(line, 50)
    ]
    assert collect_sorted_tuples(simplified_df, "name", "place") == sorted(expected)


def test_least_squares_handles_collinear_features(spark):
    df = spark.range(20).selectExpr(
        "double(id) AS a", "id * 2D AS b", "0D AS c", "id * 6D AS y"
    )
    assert np.dot(
        fit_least_squares(df, ["a", "b", "c"], "y"), [1, 2, 0]
    ) == pytest.approx(6)


@pytest.mark.parametrize(
    "values, clusters",
    [([0.0] * 5, 1), ([0.0, 1e-15, 1.0], 2), ([0.0, 1e-4, 2e-4, 3e-4, 9.0], 4)],
)
def test_clusters_are_never_empty(spark, values, clusters):
    result = with_cluster(
        spark.createDataFrame([(value,) for value in values], ["x"]),
        ["x"],
        4,
        "cluster",
    )
    assert {row["cluster"] for row in collect_rows(result)} == set(range(clusters))
