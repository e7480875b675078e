"""Infer the road network used by the fleet from its GPS tracks alone."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.analytics.road_cells import (
    CELL_KM,
    CELLS_PER_DEGREE,
    extract_centre_lines,
)
from roadtally.analytics.tracks import (
    MAX_PLAUSIBLE_KMH,
    with_jump_flag,
    with_steps,
    with_trip,
)
from roadtally.functions.clock import HOUR
from roadtally.functions.geo import (
    cell_at,
    cell_indexes,
    distance_km,
    neighbouring_cells,
)
from roadtally.operators.components import with_component
from roadtally.operators.lineage import checkpoint, stage
from roadtally.operators.lookup import LookupTable
from roadtally.operators.ordered import with_row_number, with_running
from roadtally.operators.runs import find_runs
from roadtally.operators.slices import SLICE_COLUMN, slice_by_time

TRIP_KEYS = ["vclid", "start_ts"]

TRACE_SPACING_KM = 0.1
# Average points within this many seconds of each other so GPS noise does not inflate distances.
SMOOTHING_SECONDS = 7
# Long steps may cut corners, so they are weaker evidence of a road. A step of this length gets half weight.
HALF_WEIGHT_STEP_KM = 1.0


class RoadMap(NamedTuple):
    """An inferred road network: its geometry (`cells`), its `roads` and `junctions`, and map-matched trip `legs`."""

    cells: DataFrame
    roads: DataFrame
    junctions: DataFrame
    legs: DataFrame


def build_trip_points(track: DataFrame) -> DataFrame:
    """Label points with their trip's `start_ts`, drop GPS jumps and checkpoint the result for reuse."""
    labelled = with_trip(track.select("vclid", "ts", "lon", "lat", "v"))
    return checkpoint(
        with_jump_flag(labelled)
        .filter("NOT is_jump")
        .select(*TRIP_KEYS, "ts", "lon", "lat", "v")
    )


def build_traces(points: DataFrame) -> DataFrame:
    """Interpolate each trip into samples at most 100 m apart, using all its points regardless of their spacing.

    Each sample has the `km` it represents, its step's speed and length, and `from_fix_km` to the nearest GPS fix.
    As in `build_trips`, steps with an implausible speed are excluded.
    """
    window = Window.partitionBy(*TRIP_KEYS, SLICE_COLUMN, F.signum("lon")).orderBy(
        F.unix_seconds("ts")
    )
    window = window.rangeBetween(-SMOOTHING_SECONDS, SMOOTHING_SECONDS)
    smoothed_coords = {axis: F.avg(axis).over(window) for axis in ("lon", "lat")}
    steps = (
        with_steps(slice_by_time(points, "ts").withColumns(smoothed_coords))
        .selectExpr(
            "*",
            f"step_km / step_seconds * {HOUR} AS kmh",
            f"ceil(step_km / {TRACE_SPACING_KM}D) AS samples",
        )
        .filter(f"samples > 0 AND kmh <= {MAX_PLAUSIBLE_KMH}")
        .selectExpr(
            "*",
            "explode(sequence(1, samples)) AS sample_no",
            "pmod(lon - prev_lon + 180, 360) - 180 AS east",
        )
        .selectExpr("*", "(sample_no - 0.5D) / samples AS share")
    )
    return steps.selectExpr(
        *TRIP_KEYS,
        "timestamp_millis(unix_millis(prev_ts) + bigint(1000 * step_seconds * share)) AS ts",
        "pmod(prev_lon + east * share + 180, 360) - 180 AS lon",
        "prev_lat + (lat - prev_lat) * share AS lat",
        "step_km / samples AS km",
        "kmh",
        "step_km",
        "step_km * least(share, 1 - share) AS from_fix_km",
    )


def infer_road_map(track: DataFrame) -> RoadMap:
    """Infer roads and junctions, and map-match every trip to the roads.

    Traces are rasterized to a grid of about 200 m and thinned to centre lines. Adjacent cells near which three or more
    lines meet form a junction, and the cells between junctions form a road. Each uses its minimum cell ID as its ID.
    """
    points = build_trip_points(track)
    samples = stage(
        build_traces(points).withColumn("cell", cell_at("lon", "lat", CELLS_PER_DEGREE))
    )
    cell_stats = checkpoint(
        samples.groupBy("cell").agg(
            F.expr("sum(km) AS driven_km"),
            F.expr("sum(km / kmh) AS hours"),
            F.expr(
                f"sum(km / (1 + pow(step_km / {HALF_WEIGHT_STEP_KM}, 2))) AS evidence"
            ),
            F.expr(f"0.5D + min(from_fix_km) / {CELL_KM}D AS slack"),
        )
    )
    snapped_cells = stage(
        extract_centre_lines(cell_stats).join(cell_stats, "cell", "left")
    )
    cells = stage(_label_roads_and_junctions(snapped_cells))
    cell_roads = (
        snapped_cells.select("cell", "home")
        .join(cells.selectExpr("cell AS home", "road_id"), "home")
        .drop("home")
    )
    legs = _build_road_legs(
        LookupTable(cell_roads, ["cell"]).attach(
            samples.select(*TRIP_KEYS, "ts", "km", "cell")
        ),
        points,
    )

    centroid_cols = (F.avg(axis).alias(axis) for axis in ("lon", "lat"))
    junctions = (
        cells.filter("junction_id IS NOT NULL")
        .groupBy("junction_id")
        .agg(*centroid_cols)
    )
    road_ends = checkpoint(_find_road_ends(cells, junctions))
    junction_roads = road_ends.groupBy("junction_id").agg(
        F.sort_array(F.collect_list("road_id")).alias("road_ids")
    )
    roads = LookupTable(_summarize_roads(cells, road_ends, legs), ["road_id"])
    enriched_legs = roads.attach(legs, "left").selectExpr(
        *TRIP_KEYS,
        "leg_no",
        "road_id",
        "entered_at",
        "left_at",
        "km",
        "length_km AS road_km",
        "trips AS road_trips",
    )
    return RoadMap(
        cells, roads.rows, junctions.join(junction_roads, "junction_id"), enriched_legs
    )


def _join_adjacent_cells(
    cells: DataFrame, other_cells: DataFrame, *join_keys: str
) -> DataFrame:
    """Join each cell to adjacent `other_cells` with matching `join_keys`. The adjacent cell's ID becomes `other`."""
    neighbours = cells.withColumn("other", F.explode(neighbouring_cells("cell")))
    return neighbours.join(
        other_cells.withColumnRenamed("cell", "other"), ["other", *join_keys]
    )


def _label_roads_and_junctions(snapped_cells: DataFrame) -> DataFrame:
    """Label each centre-line cell with a `road_id` or `junction_id` and aggregate the traffic snapped to it."""
    lon, lat = ((index + 0.5) / CELLS_PER_DEGREE for index in cell_indexes("cell"))
    traffic = snapped_cells.groupBy(F.expr("home AS cell")).agg(
        *(F.sum(name).alias(name) for name in ("driven_km", "hours"))
    )
    cells = snapped_cells.filter("cell = home").select(
        "cell", lon.alias("lon"), lat.alias("lat"), "arms", "length_km"
    )
    nodes = cells.selectExpr("cell", "arms > 2 AS is_junction")
    edges = (
        _join_adjacent_cells(nodes, nodes, "is_junction")
        .selectExpr("cell AS a", "other AS b")
        .filter("a < b")
    )
    return with_component(
        cells.join(traffic, "cell"), "cell", edges, "part"
    ).selectExpr(
        "* EXCEPT (arms, part)",
        "IF(arms > 2, NULL, part) AS road_id",
        "IF(arms > 2, part, NULL) AS junction_id",
    )


def _find_road_ends(cells: DataFrame, junctions: DataFrame) -> DataFrame:
    """Return adjacent road-junction pairs, with `gap_km` from the road's last cell to the junction's centroid."""
    junction_cells = cells.select("cell", "junction_id").join(junctions, "junction_id")
    road_cells = cells.filter("road_id IS NOT NULL").selectExpr(
        "cell", "road_id", "lon AS x", "lat AS y", "length_km"
    )
    gap = distance_km("lon", "lat", "x", "y") - F.col("length_km") / 2
    return (
        _join_adjacent_cells(junction_cells, road_cells)
        .groupBy("road_id", "junction_id")
        .agg(F.min(gap).alias("gap_km"))
    )


def _build_road_legs(matched_samples: DataFrame, points: DataFrame) -> DataFrame:
    """Split each trip into numbered legs, one per consecutive run on the same road.

    Travel through a junction is assigned to the previous road, or to the next road at the start of a trip. A trip that
    matches no road gets a single leg with a null `road_id`.
    """
    runs = find_runs(
        slice_by_time(matched_samples, "ts"),
        TRIP_KEYS,
        "ts",
        same=["road_id"],
        measures={"km": (F.sum, "km")},
    )
    road_expr = "IF(road_id IS NULL, NULL, struct(first_at, road_id)) AS road"
    runs = checkpoint(
        slice_by_time(
            runs.selectExpr(*TRIP_KEYS, "first_at AS ts", "last_at", "km", road_expr),
            "ts",
        )
    )
    first_roads = runs.groupBy(*TRIP_KEYS).agg(F.min("road").alias("opening"))
    filled = with_running(runs, TRIP_KEYS, ["ts"], {"road": (F.max, "road")}).join(
        first_roads, TRIP_KEYS
    )
    filled = filled.withColumn("road_id", F.expr("coalesce(road, opening).road_id"))
    merged = find_runs(
        filled,
        TRIP_KEYS,
        "ts",
        same=["road_id"],
        measures={"km": (F.sum, "km"), "left_at": (F.max, "last_at")},
    )
    trips = points.groupBy(*TRIP_KEYS).agg(F.max("ts").alias("end_ts"))
    legs = trips.join(merged, TRIP_KEYS, "left").selectExpr(
        *TRIP_KEYS,
        "road_id",
        "coalesce(first_at, start_ts) AS entered_at",
        "coalesce(left_at, end_ts) AS left_at",
        "coalesce(km, 0) AS km",
    )
    numbered = with_row_number(checkpoint(legs), TRIP_KEYS, ["entered_at"], "leg_no")
    return checkpoint(numbered.withColumn("leg_no", F.expr("int(leg_no)")))


def _summarize_roads(
    cells: DataFrame, road_ends: DataFrame, legs: DataFrame
) -> DataFrame:
    """Compute each road's bounding box, mean speed, usage and junction-to-junction length (independent of any one trip)."""
    bbox_cols = (
        F.expr(f"{bound}({axis}) AS {bound}_{axis}")
        for bound in ("min", "max")
        for axis in ("lon", "lat")
    )
    mean_speed = F.expr("try_divide(sum(driven_km), sum(hours)) AS mean_kmh")
    road_stats = cells.groupBy("road_id").agg(
        *bbox_cols, mean_speed, F.expr("sum(length_km) AS length_km")
    )
    gaps = road_ends.groupBy("road_id").agg(F.expr("sum(gap_km) AS gap_km"))
    usage = legs.groupBy("road_id").agg(
        F.expr("count(DISTINCT vclid, start_ts) AS trips"),
        F.expr("count(DISTINCT vclid) AS vehicles"),
    )
    roads = (
        road_stats.filter("road_id IS NOT NULL")
        .join(usage, "road_id", "left")
        .join(gaps, "road_id", "left")
    )
    return roads.fillna(0, ["trips", "vehicles", "gap_km"]).selectExpr(
        "* EXCEPT (length_km, gap_km)", "length_km + gap_km AS length_km"
    )
