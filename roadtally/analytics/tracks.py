"""GPS track cleaning, trip segmentation, and stop and speed analysis."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import (
    HOUR,
    LOCAL_ZONE,
    MINUTE,
    clock_is_plausible,
    seconds_between,
    to_local_timestamp,
)
from roadtally.functions.geo import METRES_PER_DEGREE, distance_km, grid_index
from roadtally.ingest.telemetry import STATUS_CHANNELS
from roadtally.operators.lineage import checkpoint
from roadtally.operators.ordered import with_adjacent, with_nearby, with_running
from roadtally.operators.picking import first_per_key, last_per_key
from roadtally.operators.polyline import simplify
from roadtally.operators.runs import find_runs
from roadtally.operators.slices import slice_by_time

TRIP_GAP = 10 * MINUTE
STATIONARY_THRESHOLD_KMH = 1
MAX_PLAUSIBLE_KMH = 200

TRACK_DETAIL_COLUMNS = ("lon", "lat", "alt", "v", *STATUS_CHANNELS)


def filter_valid_points(points: DataFrame) -> DataFrame:
    """Keep points with a non-null speed, valid coordinates and a plausible timestamp."""
    has_fix = "abs(lon) <= 180 AND abs(lat) <= 90 AND (lon <> 0 OR lat <> 0) AND v IS NOT NULL"
    return points.filter(has_fix).filter(clock_is_plausible("ts"))


def clean_track(
    points: DataFrame, detail_cols: Sequence[str] = TRACK_DETAIL_COLUMNS
) -> DataFrame:
    """Deduplicate valid points per vehicle and second, keeping the first to arrive with only its keys and `detail_cols`.

    Keeping one point per second bounds the size of the time slices used by all downstream steps.
    """
    valid_points = filter_valid_points(points).select(
        "vclid", "ts", "seq", "point_no", *detail_cols
    )
    return first_per_key(valid_points, ["vclid", "ts"], ["seq", "point_no"])


def get_latest_points(points: DataFrame) -> DataFrame:
    """Return the latest point of each vehicle's clean track without building the full track."""
    valid_points = filter_valid_points(points).select(
        "vclid", "ts", "seq", "point_no", "lon", "lat", "v", "engine"
    )
    return last_per_key(
        valid_points, ["vclid"], ["ts", F.bitwise_not("seq"), F.bitwise_not("point_no")]
    )


@cache
def _step_columns() -> tuple[Column, Column]:
    return distance_km("prev_lon", "prev_lat", "lon", "lat"), seconds_between(
        "prev_ts", "ts"
    )


def with_steps(track: DataFrame) -> DataFrame:
    """Add the previous point of the same trip, and `step_km` and `step_seconds` from it; null at a trip's start."""
    km, seconds = _step_columns()
    paired = with_nearby(
        track, ["vclid"], "ts", TRIP_GAP, previous=["ts", "lon", "lat"]
    )
    return paired.withColumns({"step_km": km, "step_seconds": seconds})


def build_trips(track: DataFrame) -> DataFrame:
    """Split tracks into trips at gaps longer than ten minutes. Steps with an implausible speed add no distance."""
    position = F.struct("ts", "lon", "lat")
    valid_km = F.expr(
        f"IF(step_km / (step_seconds / {HOUR}) <= {MAX_PLAUSIBLE_KMH}, step_km, 0)"
    )
    measures = {
        "start": (F.min, position),
        "end": (F.max, position),
        "km": (F.sum, valid_km),
        "max_v": (F.max, "v"),
    }
    return find_runs(
        with_steps(track), ["vclid"], "ts", max_gap=TRIP_GAP, measures=measures
    ).selectExpr(
        "vclid",
        "first_at AS start_ts",
        "last_at AS end_ts",
        "start.lon AS start_lon",
        "start.lat AS start_lat",
        "end.lon AS end_lon",
        "end.lat AS end_lat",
        "rows AS points",
        "km",
        "max_v",
    )


def with_trip(track: DataFrame) -> DataFrame:
    """Add the `start_ts` and `start_lat` of each point's trip. The result is sliced by time."""
    paired = checkpoint(with_nearby(track, ["vclid"], "ts", TRIP_GAP, previous=["ts"]))
    trip_start = F.expr(
        "IF(prev_ts IS NULL, struct(ts AS start_ts, lat AS start_lat), NULL)"
    )
    labelled = with_running(paired, ["vclid"], ["ts"], {"trip": (F.max, trip_start)})
    return labelled.select("*", "trip.*").drop("trip", "prev_ts")


def find_idle_periods(track: DataFrame, min_seconds: int = 3 * MINUTE) -> DataFrame:
    """Find periods when a vehicle was stationary with its engine running, along with their locations."""
    flagged = slice_by_time(track, "ts").withColumn(
        "idle", F.expr(f"engine = '1' AND v < {STATIONARY_THRESHOLD_KMH}")
    )
    measures = {"start": (F.min, F.struct("ts", "lon", "lat"))}
    return (
        find_runs(
            flagged, ["vclid"], "ts", same=["idle"], max_gap=TRIP_GAP, measures=measures
        )
        .withColumn("seconds", seconds_between("first_at", "last_at"))
        .filter(F.col("idle") & (F.col("seconds") >= min_seconds))
        .selectExpr(
            "vclid",
            "first_at AS start_ts",
            "last_at AS end_ts",
            "seconds",
            "rows AS points",
            "start.lon",
            "start.lat",
        )
    )


def find_speeding_episodes(
    track: DataFrame, limit_kmh: float = 80, min_seconds: int = MINUTE
) -> DataFrame:
    """Find periods above the speed limit, with the peak speed and where it was first reached."""
    flagged = slice_by_time(track, "ts").withColumn("speeding", F.col("v") > limit_kmh)
    measures = {
        "peak": (F.max, F.expr("struct(v, -unix_seconds(ts) AS earliness, lon, lat)"))
    }
    return (
        find_runs(
            flagged,
            ["vclid"],
            "ts",
            same=["speeding"],
            max_gap=TRIP_GAP,
            measures=measures,
        )
        .filter(
            F.col("speeding") & (seconds_between("first_at", "last_at") >= min_seconds)
        )
        .selectExpr(
            "vclid",
            "first_at AS start_ts",
            "last_at AS end_ts",
            "peak.v AS max_v",
            "peak.lon AS peak_lon",
            "peak.lat AS peak_lat",
        )
    )


def detect_open_door_driving(track: DataFrame, min_kmh: float = 10) -> DataFrame:
    """Find periods of driving with the door open and their start locations. Points without a door state are ignored."""
    is_open_door_driving = (F.col("gate_state") == "1") & (F.col("v") >= min_kmh)
    flagged = slice_by_time(track.filter("gate_state <> ''"), "ts").withColumn(
        "exposed", is_open_door_driving
    )
    measures = {"start": (F.min, F.struct("ts", "lon", "lat")), "max_v": (F.max, "v")}
    return (
        find_runs(
            flagged,
            ["vclid"],
            "ts",
            same=["exposed"],
            max_gap=TRIP_GAP,
            measures=measures,
        )
        .filter("exposed")
        .selectExpr(
            "vclid",
            "first_at AS start_ts",
            "last_at AS end_ts",
            "rows AS points",
            "max_v",
            "start.lon",
            "start.lat",
        )
    )


def find_driving_stints(
    track: DataFrame, rest_seconds: int = 20 * MINUTE, max_seconds: int = 4 * HOUR
) -> DataFrame:
    """Find driving periods between rests, with the preceding rest duration and an `overlong` flag.

    Stationary periods and gaps in the data both count as rest, but only if they last longer than `rest_seconds`.
    """
    moving_points = slice_by_time(
        track.filter(F.col("v") >= STATIONARY_THRESHOLD_KMH), "ts"
    )
    stints = slice_by_time(
        find_runs(moving_points, ["vclid"], "ts", max_gap=rest_seconds), "first_at"
    )
    seconds = seconds_between("first_at", "last_at")
    return with_adjacent(stints, ["vclid"], "first_at", previous=["last_at"]).select(
        "vclid",
        F.col("first_at").alias("start_ts"),
        F.col("last_at").alias("end_ts"),
        seconds.alias("seconds"),
        seconds_between("prev_last_at", "first_at").alias("rested_seconds"),
        (seconds > max_seconds).alias("overlong"),
    )


def detect_status_changes(track: DataFrame) -> DataFrame:
    """Return all door, engine and ignition state transitions. Missing values do not end or change a state."""
    keys = ["vclid", "signal"]
    states = track.unpivot(
        ["vclid", "ts", "lon", "lat"], list(STATUS_CHANNELS), "signal", "state"
    ).filter("state <> ''")
    measures = {"start": (F.min, F.struct("ts", "lon", "lat"))}
    state_runs = find_runs(
        slice_by_time(states, "ts"), keys, "ts", same=["state"], measures=measures
    )
    return (
        with_adjacent(
            slice_by_time(state_runs, "first_at"),
            keys,
            "first_at",
            previous=["state", "first_at"],
        )
        .filter("prev_state IS NOT NULL")
        .withColumn("held_seconds", seconds_between("prev_first_at", "first_at"))
        .selectExpr(
            *keys,
            "start.ts",
            "prev_state AS old_value",
            "state AS new_value",
            "start.lon",
            "start.lat",
            "held_seconds",
        )
    )


def with_jump_flag(track: DataFrame) -> DataFrame:
    """Add each point's implied incoming and outgoing speeds, and set `is_jump` when both are implausible."""
    position_cols = ["ts", "lon", "lat"]
    km_in, seconds_in = _step_columns()
    km_out = distance_km("lon", "lat", "next_lon", "next_lat")
    seconds_out = seconds_between("ts", "next_ts")
    return (
        with_nearby(
            track,
            ["vclid"],
            "ts",
            TRIP_GAP,
            previous=position_cols,
            following=position_cols,
        )
        .withColumns(
            {
                "kmh_in": km_in / (seconds_in / HOUR),
                "kmh_out": km_out / (seconds_out / HOUR),
            }
        )
        .withColumn(
            "is_jump",
            F.expr(
                f"(kmh_in > {MAX_PLAUSIBLE_KMH} AND kmh_out > {MAX_PLAUSIBLE_KMH}) IS TRUE"
            ),
        )
    )


def find_gps_jumps(track: DataFrame) -> DataFrame:
    """Return GPS outliers: points whose incoming and outgoing speeds are both implausible."""
    return (
        with_jump_flag(track)
        .filter("is_jump")
        .select("vclid", "ts", "lon", "lat", "kmh_in", "kmh_out")
    )


def resample(track: DataFrame) -> DataFrame:
    """Resample each trip to whole minutes, interpolating positions and forward-filling speed."""
    paired = with_nearby(
        track, ["vclid"], "ts", TRIP_GAP, following=["ts", "lon", "lat"]
    ).selectExpr(
        "*",
        f"ceil(unix_seconds(ts) / {MINUTE}) * {MINUTE} AS first_tick",
        "coalesce(unix_seconds(next_ts) - 1, unix_seconds(ts)) AS last_tick",
    )
    ticks = (
        paired.filter("first_tick <= last_tick")
        .selectExpr("*", f"explode(sequence(first_tick, last_tick, {MINUTE})) AS tick")
        .withColumn("observed", F.expr("tick = unix_seconds(ts)"))
        .withColumn(
            "share",
            F.expr("tick - unix_seconds(ts)") / seconds_between("ts", "next_ts"),
        )
    )
    interpolated = (
        f"IF(observed, {axis}, {axis} + (next_{axis} - {axis}) * share) AS {axis}"
        for axis in ("lon", "lat")
    )
    return ticks.selectExpr(
        "vclid", "timestamp_seconds(tick) AS minute_ts", *interpolated, "v", "observed"
    )


def build_traffic_grid(track: DataFrame, tz: str = LOCAL_ZONE) -> DataFrame:
    """Aggregate point counts, vehicle counts and mean moving speed per 0.01-degree cell and local hour."""
    group_cols = {
        "cell_x": grid_index("lon", 100),
        "cell_y": grid_index("lat", 100),
        "local_hour": F.hour(to_local_timestamp("ts", tz)),
    }
    return (
        track.withColumns(group_cols)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("points"),
            F.count_distinct("vclid").alias("vehicles"),
            F.expr(f"count_if(v < {STATIONARY_THRESHOLD_KMH}) AS standing_points"),
            F.expr(f"avg(IF(v < {STATIONARY_THRESHOLD_KMH}, NULL, v)) AS mean_v"),
        )
    )


def simplify_trips(track: DataFrame, tolerance_m: float = 50) -> DataFrame:
    """Simplify each trip's polyline to within `tolerance_m`, using a planar projection scaled at its start latitude."""
    projected = with_trip(track.select("vclid", "ts", "lon", "lat")).withColumns(
        {
            "x": F.col("lon") * METRES_PER_DEGREE * F.cos(F.radians("start_lat")),
            "y": F.col("lat") * METRES_PER_DEGREE,
        }
    )
    polylines = projected.select("vclid", "start_ts", "ts", "x", "y", "lon", "lat")
    return simplify(polylines, ["vclid", "start_ts"], "ts", tolerance_m).select(
        "vclid", "ts", "start_ts", "lon", "lat"
    )
