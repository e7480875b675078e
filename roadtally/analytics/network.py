"""Freight network analytics: flows between zones and truck stop sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.analytics.tracks import STATIONARY_THRESHOLD_KMH, TRIP_GAP
from roadtally.functions.clock import seconds_between
from roadtally.functions.geo import cell_at, cell_indexes, neighbouring_cells, zone
from roadtally.operators.components import with_component
from roadtally.operators.graphs import page_rank, shortest_paths
from roadtally.operators.lineage import checkpoint
from roadtally.operators.lookup import LookupTable
from roadtally.operators.medians import median_by_key
from roadtally.operators.runs import find_runs
from roadtally.operators.slices import slice_by_time

ROUTE_KEYS = ["origin", "destination"]


def with_route(trips: DataFrame) -> DataFrame:
    """Add each trip's origin and destination zones."""
    return trips.withColumns(
        {
            "origin": zone("start_lon", "start_lat"),
            "destination": zone("end_lon", "end_lat"),
        }
    )


def _get_interzone_trips(trips: DataFrame) -> DataFrame:
    interzone_trips = with_route(trips).filter("origin <> destination")
    return interzone_trips.select(
        *ROUTE_KEYS,
        "vclid",
        "km",
        seconds_between("start_ts", "end_ts").alias("seconds"),
    )


def trip_flows(trips: DataFrame) -> DataFrame:
    """Build the interzone origin-destination table: trip count, vehicle count, median duration and mean distance."""
    interzone_trips = checkpoint(_get_interzone_trips(trips))
    totals = interzone_trips.groupBy(*ROUTE_KEYS).agg(
        F.expr("count(*) AS trips"),
        F.expr("count(DISTINCT vclid) AS vehicles"),
        F.expr("avg(km) AS mean_km"),
    )
    flows = totals.join(
        median_by_key(interzone_trips, ROUTE_KEYS, "seconds", "median_seconds"),
        ROUTE_KEYS,
    )
    return flows.select(*ROUTE_KEYS, "trips", "vehicles", "median_seconds", "mean_km")


def compute_zone_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each zone's PageRank on the interzone trip graph, with its inbound and outbound trip counts."""
    edges = checkpoint(
        _get_interzone_trips(trips)
        .groupBy(*ROUTE_KEYS)
        .count()
        .toDF("source", "target", "weight")
    )
    traffic = (
        edges.selectExpr(
            "stack(2, target, weight, 0L, source, 0L, weight) AS (zone, arriving, leaving)"
        )
        .groupBy("zone")
        .agg(F.expr("sum(arriving) AS trips_in"), F.expr("sum(leaving) AS trips_out"))
    )
    return (
        page_rank(edges, damping)
        .withColumnRenamed("node", "zone")
        .join(traffic, "zone")
    )


def find_fastest_routes(trips: DataFrame) -> DataFrame:
    """Find shortest paths from the zone with the most departures, weighting edges by median trip duration."""
    interzone_trips = checkpoint(_get_interzone_trips(trips))
    busiest_origin = (
        interzone_trips.groupBy("origin")
        .count()
        .orderBy(F.desc("count"), "origin")
        .limit(1)
    )
    edges = checkpoint(
        median_by_key(interzone_trips, ROUTE_KEYS, "seconds", "weight").toDF(
            "source", "target", "weight"
        )
    )
    return shortest_paths(edges, busiest_origin.selectExpr("origin AS node")).toDF(
        "zone", "seconds", "hops", "previous_zone"
    )


def _get_stationary_points(track: DataFrame) -> DataFrame:
    return track.filter(F.col("v") < STATIONARY_THRESHOLD_KMH).withColumn(
        "cell", cell_at("lon", "lat", 1000)
    )


def _build_site_lookup(point_counts: DataFrame, min_points: int) -> LookupTable:
    """Map each cell with at least `min_points` stationary points to a `site`, identified by its lowest cell id."""
    dense_cells = (
        point_counts.groupBy("cell")
        .agg(F.sum("points").alias("points"))
        .filter(F.col("points") >= min_points)
    )
    dense_cells = checkpoint(dense_cells.select("cell"))
    adjacent_pairs = dense_cells.select(
        F.col("cell").alias("a"), F.explode(neighbouring_cells("cell")).alias("b")
    ).filter("a < b")
    return LookupTable(
        with_component(
            dense_cells, "cell", adjacent_pairs.join(dense_cells.toDF("b"), "b"), "site"
        ),
        ["cell"],
    )


def find_stop_sites(track: DataFrame, min_points: int = 3) -> DataFrame:
    """Find stop sites (yards, depots, queues) by clustering adjacent 0.001-degree cells where trucks often stop."""
    cell_stats = checkpoint(
        _get_stationary_points(track)
        .groupBy("cell", "vclid")
        .agg(
            F.expr("count(*) AS points"),
            F.expr("sum(lon) AS lon_sum"),
            F.expr("sum(lat) AS lat_sum"),
        )
    )
    return (
        _build_site_lookup(cell_stats, min_points)
        .attach(cell_stats)
        .groupBy(*cell_indexes("site"))
        .agg(
            F.expr("count(DISTINCT cell) AS cells"),
            F.expr("sum(points) AS points"),
            F.expr("count(DISTINCT vclid) AS vehicles"),
            F.expr("sum(lon_sum) / sum(points) AS lon"),
            F.expr("sum(lat_sum) / sum(points) AS lat"),
        )
    )


def find_site_visits(track: DataFrame, min_points: int = 3) -> DataFrame:
    """Sessionize each truck's stationary points into site visits, splitting on a site change or a ten-minute gap."""
    stationary_points = checkpoint(
        _get_stationary_points(track).selectExpr("vclid", "ts", "cell", "1 AS points")
    )
    site_points = slice_by_time(
        _build_site_lookup(stationary_points, min_points).attach(stationary_points),
        "ts",
    )
    return find_runs(
        site_points, ["vclid"], "ts", same=["site"], max_gap=TRIP_GAP
    ).select(
        "vclid",
        *cell_indexes("site"),
        F.col("first_at").alias("arrived_at"),
        F.col("last_at").alias("left_at"),
        seconds_between("first_at", "last_at").alias("seconds"),
    )
