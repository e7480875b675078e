"""Test road inference, route anomaly detection and convoy detection on synthetic maps with known ground truth."""

import itertools
import random

import pytest

from roadtally.analytics import convoys, routes
from roadtally.analytics.roads import infer_road_map
from roadtally.analytics.routes import detect_route_anomalies
from roadtally.operators.lineage import checkpoint
from roadtally.plans import network
from tests.brute_force import group_by
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_rows,
    collect_sorted_tuples,
)

TRACK_SCHEMA = "vclid string, ts timestamp, lon double, lat double, v double"
WEST = 112.02 + 33.02j
EAST = 112.22 + 33.06j
NORTH = 112.10 + 33.14j
MIDDLE = 112.12 + 33.04j


def make_track(
    vehicle: str, *waypoints: complex, pause_at: int | None = None
) -> list[tuple]:
    """Generate a noisy track through the waypoints, with a point every 40 seconds."""
    rng, points = random.Random(vehicle), []
    for start, end in itertools.pairwise(waypoints):
        num_steps = round(abs(end - start) / rng.uniform(0.004, 0.007))
        points += [
            (start + (end - start) * step / num_steps, 55.0)
            for step in range(num_steps)
        ]
    points.append((waypoints[-1], 0.0))
    if pause_at:
        points[pause_at:pause_at] = [(points[pause_at][0], 0.0)] * 10
    return [
        (
            vehicle,
            timestamp_at(40 * step),
            position.real + rng.gauss(0, 4e-5),
            position.imag + rng.gauss(0, 4e-5),
            speed,
        )
        for step, (position, speed) in enumerate(points)
    ]


def test_infers_roads_and_matches_trips_at_three_way_junction(spark):
    towns = {"W": WEST, "E": EAST, "N": NORTH}
    points = [
        point
        for a, b in itertools.permutations(towns, 2)
        for truck in range(4)
        for point in make_track(f"{a}{b}{truck}", towns[a], MIDDLE, towns[b])
    ]
    points[7] = (*points[7][:2], 113.0, 34.0, 55.0)
    road_map = infer_road_map(spark.createDataFrame(points, TRACK_SCHEMA))

    road_id_by_town = {}
    for vehicle, legs in group_by(
        collect_rows(road_map.legs.orderBy("leg_no")), "vclid"
    ).items():
        assert [leg["leg_no"] for leg in legs] == [1, 2]
        for town, leg in zip(vehicle, legs):
            assert road_id_by_town.setdefault(town, leg["road_id"]) == leg["road_id"]
    roads = {row["road_id"]: row for row in collect_rows(road_map.roads)}
    assert sorted(roads) == sorted(road_id_by_town.values())
    assert [
        roads[road_id_by_town[town]]["length_km"] for town in "WEN"
    ] == pytest.approx([9.6, 9.6, 11.3], abs=1)
    assert {row["trips"] for row in roads.values()} == {16}


def make_northbound_track(
    vehicle: str,
    start: complex,
    distance_km: float,
    speed_kmh: float,
    interval_seconds: int,
) -> list[tuple]:
    """Generate a noisy track heading due north at constant speed, with a point every `interval_seconds`."""
    rng = random.Random(vehicle)
    times = range(0, round(distance_km / speed_kmh * 3600) + 1, interval_seconds)
    noise = (complex(rng.gauss(0, 3e-5), rng.gauss(0, 3e-5)) for _ in times)
    positions = (
        start + 1j * speed_kmh * time / 3600 / 111.195 + error
        for time, error in zip(times, noise)
    )
    return [
        (vehicle, timestamp_at(time), position.real, position.imag, speed_kmh)
        for time, position in zip(times, positions)
    ]


def test_infers_roads_and_distances_from_dense_slow_and_sparse_tracks(spark):
    scenarios = {
        "dense": (10, 60.0, 1),
        "slow": (10, 6.0, 30),
        "dense and slow": (5, 6.0, 1),
        "sparse": (42, 70.0, 120),
    }
    tracks = (
        make_northbound_track(
            f"{scenario}{truck}", WEST + index / 2, *scenarios[scenario]
        )
        for index, scenario in enumerate(scenarios)
        for truck in range(5)
    )
    road_map = infer_road_map(
        spark.createDataFrame(itertools.chain(*tracks), TRACK_SCHEMA)
    )
    legs = collect_rows(road_map.legs)
    assert (
        len(legs) == 20
        and road_map.roads.count() == 4
        and road_map.junctions.count() == 0
    )
    for leg in legs:
        assert [leg["km"], leg["road_km"]] == pytest.approx(
            [scenarios[leg["vclid"][:-1]][0]] * 2, rel=0.07
        )


def test_detects_junctions_at_shallow_forks_and_crossings_but_not_u_turns(spark):
    scenarios = {
        "fork": [(WEST, WEST + 0.1, WEST + 0.2 + side * 0.008j) for side in (1, -1)],
        "crossing": [
            (WEST + 1, WEST + 1.2),
            (WEST + 1.08 - 0.08j, WEST + 1.12 + 0.08j),
        ],
        "turn": [(WEST + 2, WEST + 2.1), (WEST + 2, WEST + 2.09, WEST + 2)],
    }
    tracks = (
        make_track(f"{scenario}{i}{truck}", *scenarios[scenario][i])
        for scenario in scenarios
        for i in (0, 1)
        for truck in range(3)
    )
    road_map = infer_road_map(
        spark.createDataFrame(itertools.chain(*tracks), TRACK_SCHEMA)
    )
    legs = group_by(
        (row | {"kind": row["vclid"][:-2]} for row in collect_rows(road_map.legs)),
        "kind",
    )
    road_ids = {
        scenario: sorted({leg["road_id"] for leg in rows})
        for scenario, rows in legs.items()
    }
    assert [len(road_ids[scenario]) for scenario in scenarios] == [3, 4, 1] and len(
        legs["fork"]
    ) == len(legs["crossing"]) == 12
    assert collect_sorted_tuples(road_map.junctions, "road_ids") == [
        (road_ids["fork"],),
        (road_ids["crossing"],),
    ]
    assert max((leg["km"], leg["road_km"]) for leg in legs["turn"]) == pytest.approx(
        (16.8, 9.3), rel=0.05
    )


def test_inferred_roads_cover_most_of_distance_driven(spark, sample):
    matched_km = sum(
        row["km"] for row in collect_rows(network.road_network(spark, sample.tables))
    )
    assert matched_km / sum(row["km"] for row in sample["trips"]) == pytest.approx(
        0.95, abs=0.06
    )


def test_partition_count_scales_with_track_size_without_changing_verdicts(
    spark, monkeypatch
):
    tracks = [make_track(f"usual{truck}", WEST, EAST) for truck in range(60)] + [
        make_track("detour", WEST, MIDDLE + 0.03j, EAST)
    ]
    track_df = spark.createDataFrame(itertools.chain(*tracks), TRACK_SCHEMA)
    expected = collect_rows(detect_route_anomalies(track_df))
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    partition_counts = []

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        partition_counts.append(checkpointed_df.rdd.getNumPartitions())
        return checkpointed_df

    monkeypatch.setattr(routes, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(
        routes, "POINTS_PER_TASK", track_df.count() // 12, raising=False
    )
    assert_same_rows(detect_route_anomalies(track_df), expected)
    assert (
        min(partition_counts[1:]) >= 12
        and spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions
    )


def test_flags_only_injected_detours_and_stops(spark):
    tracks = [make_track(f"usual{truck}", WEST, EAST) for truck in range(8)] + [
        make_track("detour", WEST, MIDDLE + 0.03j, EAST),
        make_track("unusual_stop", WEST, EAST, pause_at=12),
        make_track("detour_and_stop", WEST, MIDDLE - 0.04j, EAST, pause_at=20),
        make_track("usual9", WEST, EAST, pause_at=1),
        make_track("unknown_route", NORTH, EAST),
    ]
    result = detect_route_anomalies(
        spark.createDataFrame(itertools.chain(*tracks), TRACK_SCHEMA)
    )
    assert collect_sorted_tuples(result, "vclid", "verdict") == sorted(
        (track[0][0], track[0][0].rstrip("0123456789")) for track in tracks
    )


def test_detects_full_convoy_duration_in_transient_dense_traffic(spark, monkeypatch):
    monkeypatch.setattr(convoys, "TRUCKS_PER_BLOCK", 2)
    background_traffic = [
        (f"crowd{truck}", timestamp_at(60 * minute), 180.0, 0.0, 30.0)
        for truck in range(3_000)
        for minute in range(9)
    ]
    convoy_longitudes = {"a": 179.9995, "b": -179.9995, "c": -179.9980}
    samples = background_traffic + [
        (truck, timestamp_at(60 * minute), lon, 0.0, 30.0)
        for truck, lon in convoy_longitudes.items()
        for minute in range(12)
    ]
    result = convoys.detect_convoys(
        spark.createDataFrame(samples, TRACK_SCHEMA).withColumnRenamed(
            "ts", "minute_ts"
        )
    )
    pairs = collect_sorted_tuples(result, "vclid_a", "vclid_b", "minutes", "first_ts")
    assert pairs == [("a", "b", 12, timestamp_at(0)), ("b", "c", 12, timestamp_at(0))]
