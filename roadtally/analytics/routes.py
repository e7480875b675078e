"""Detect trips that deviate from the usual route between their origin and destination zones."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.analytics.network import ROUTE_KEYS, with_route
from roadtally.analytics.roads import TRIP_KEYS, build_traces, build_trip_points
from roadtally.analytics.tracks import STATIONARY_THRESHOLD_KMH, build_trips
from roadtally.functions.clock import MINUTE, seconds_between
from roadtally.functions.geo import cell_at, distance_km, neighbouring_cells
from roadtally.operators.lineage import checkpoint
from roadtally.operators.lookup import LookupTable
from roadtally.operators.medians import median_by_key
from roadtally.operators.runs import find_runs
from roadtally.operators.slices import scaled_shuffle_partitions, slice_by_time

CELLS_PER_DEGREE = 200
# Minimum trips to establish a route, and the share of other trips that must pass near a cell for it to be on-route.
MIN_ROUTE_TRIPS, MIN_USUAL_SHARE = 4, 0.2
# A detour covers this distance off-route, or exceeds the median route length by both this distance and this share.
DETOUR_KM, DETOUR_SHARE = 2.0, 0.25
# Minimum stop duration, minimum distance from the trip's endpoints, and vehicle count that makes a stop location usual.
MIN_STOP_SECONDS = 3 * MINUTE
TERMINAL_KM = 1.0
USUAL_STOP_VEHICLES = 3
# Each cell visit is exploded to all neighbouring cells, so a task handles fewer visits than points.
POINTS_PER_TASK = 300_000
VISITS_PER_TASK = 100_000


def detect_route_anomalies(track: DataFrame) -> DataFrame:
    """Classify each inter-zone trip by comparing it with other trips between the same zones.

    `verdict` is `detour`, `unusual_stop`, `detour_and_stop`, `usual`, or `unknown_route` when the route has too few
    trips to detect a detour. The other columns hold the supporting metrics.
    """
    track = checkpoint(track.select("vclid", "ts", "lon", "lat", "v"))
    with scaled_shuffle_partitions(track.sparkSession, track.count(), POINTS_PER_TASK):
        return checkpoint(_classify_trips(track))


def _classify_trips(track: DataFrame) -> DataFrame:
    points = build_trip_points(track)
    cell = cell_at("lon", "lat", CELLS_PER_DEGREE).alias("cell")
    visits = checkpoint(
        build_traces(points).groupBy(*TRIP_KEYS, cell).agg(F.sum("km").alias("cell_km"))
    )
    trip_distances = visits.groupBy(*TRIP_KEYS).agg(F.sum("cell_km").alias("km"))
    interzone_trips = (
        with_route(build_trips(track))
        .filter("origin <> destination")
        .drop("points", "max_v", "km")
    )
    trips = LookupTable(
        interzone_trips.join(trip_distances, TRIP_KEYS, "left").fillna(0, ["km"]),
        TRIP_KEYS,
    )
    trip_counts = trips.rows.groupBy(*ROUTE_KEYS).agg(F.count("*").alias("route_trips"))
    routes = LookupTable(
        trip_counts.join(
            median_by_key(trips.rows, ROUTE_KEYS, "km", "usual_km"), ROUTE_KEYS
        ),
        ROUTE_KEYS,
    )

    is_detour = f"""
        route_trips >= {MIN_ROUTE_TRIPS}
        AND (off_route_km >= {DETOUR_KM} OR km - usual_km >= greatest({DETOUR_KM}, usual_km * {DETOUR_SHARE}))
    """
    verdict_expr = f"""
        CASE WHEN {is_detour} THEN IF(unusual_stops > 0, 'detour_and_stop', 'detour')
             WHEN unusual_stops > 0 THEN 'unusual_stop'
             WHEN route_trips < {MIN_ROUTE_TRIPS} THEN 'unknown_route'
             ELSE 'usual' END AS verdict
    """
    metric_cols = [
        "route_trips",
        "km",
        "usual_km",
        "off_route_km",
        "unusual_stops",
        "unusual_stop_seconds",
    ]
    return (
        routes.attach(trips.rows)
        .join(_compute_off_route_distance(visits, trips, routes), TRIP_KEYS, "left")
        .join(_find_unusual_stops(points, trips), TRIP_KEYS, "left")
        .fillna(0, metric_cols)
        .selectExpr(
            *TRIP_KEYS, *ROUTE_KEYS, verdict_expr, *metric_cols, "stop_lon", "stop_lat"
        )
    )


def _compute_off_route_distance(
    visits: DataFrame, trips: LookupTable, routes: LookupTable
) -> DataFrame:
    """Sum each trip's distance in cells that few other trips on the same route pass near."""
    num_partitions = max(
        math.ceil(visits.count() / VISITS_PER_TASK),
        visits.sparkSession.sparkContext.defaultParallelism,
    )
    visits = trips.attach(visits).select(*TRIP_KEYS, *ROUTE_KEYS, "cell", "cell_km")
    # Repartition by trip so neighbouring cells are deduplicated within a partition and only counts are shuffled.
    cell_trip_counts = (
        visits.repartition(num_partitions, *TRIP_KEYS)
        .select(
            *TRIP_KEYS, *ROUTE_KEYS, F.explode(neighbouring_cells("cell")).alias("cell")
        )
        .distinct()
        .groupBy(*ROUTE_KEYS, "cell")
        .agg(F.count("*").alias("passing"))
    )
    rare_cells = routes.attach(cell_trip_counts).filter(
        f"passing - 1 < (route_trips - 1) * {MIN_USUAL_SHARE}"
    )
    off_route_visits = LookupTable(
        rare_cells.select(*ROUTE_KEYS, "cell"), [*ROUTE_KEYS, "cell"]
    ).attach(visits)
    return off_route_visits.groupBy(*TRIP_KEYS).agg(
        F.sum("cell_km").alias("off_route_km")
    )


def _find_unusual_stops(points: DataFrame, trips: LookupTable) -> DataFrame:
    """Summarize each trip's long mid-route stops where few other vehicles stop, including the location of the longest."""
    flagged = slice_by_time(points, "ts").withColumn(
        "standing", F.col("v") < STATIONARY_THRESHOLD_KMH
    )
    stops = checkpoint(
        find_runs(
            flagged,
            TRIP_KEYS,
            "ts",
            same=["standing"],
            measures={"at": (F.min, F.struct("ts", "lon", "lat"))},
        )
        .select(
            *TRIP_KEYS,
            "standing",
            "at.lon",
            "at.lat",
            seconds_between("first_at", "last_at").alias("seconds"),
        )
        .filter(f"standing AND seconds >= {MIN_STOP_SECONDS}")
        .withColumn("cell", cell_at("lon", "lat", CELLS_PER_DEGREE))
    )
    nearby_stops = stops.select(
        "vclid", F.explode(neighbouring_cells("cell")).alias("cell")
    )
    vehicle_counts = LookupTable(
        nearby_stops.groupBy("cell").agg(F.count_distinct("vclid").alias("vehicles")),
        ["cell"],
    )
    nearest_endpoint_km = F.least(
        *(
            distance_km("lon", "lat", f"{end}_lon", f"{end}_lat")
            for end in ("start", "end")
        )
    )
    return (
        trips.attach(vehicle_counts.attach(stops))
        .filter(
            (F.col("vehicles") < USUAL_STOP_VEHICLES)
            & (nearest_endpoint_km > TERMINAL_KM)
        )
        .groupBy(*TRIP_KEYS)
        .agg(
            F.expr("count(*) AS unusual_stops"),
            F.expr("sum(seconds) AS unusual_stop_seconds"),
            F.expr("max(struct(seconds, lon, lat)).lon AS stop_lon"),
            F.expr("max(struct(seconds, lon, lat)).lat AS stop_lat"),
        )
    )
