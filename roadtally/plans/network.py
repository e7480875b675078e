"""Reports on the locations and road network used by the fleet."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import network, roads, routes
from roadtally.functions.clock import LOCAL_ZONE
from roadtally.plans import inputs, tracks
from roadtally.sinks.runs import new_run
from roadtally.sources.tables import Tables


def trip_flows(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Build the fleet's origin-destination table, with typical travel times."""
    return network.trip_flows(tracks.trips(spark, tables, tz=tz))


def zone_rank(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Rank zones by their PageRank in the freight network."""
    return network.compute_zone_pagerank(tracks.trips(spark, tables, tz=tz))


def fastest_routes(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Find the fastest path over observed connections from the busiest zone to every reachable zone."""
    return network.find_fastest_routes(tracks.trips(spark, tables, tz=tz))


def stop_sites(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Find connected areas where vehicles stop, such as yards, depots and queues."""
    return network.find_stop_sites(inputs.read_track(spark, tables, tz))


def site_visits(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Return each vehicle's visits and dwell times at stop sites, to measure loading and waiting times."""
    return network.find_site_visits(inputs.read_track(spark, tables, tz))


def _write_road_map(track: DataFrame, output: str | None) -> DataFrame:
    road_map = roads.infer_road_map(track)
    with new_run(track.sparkSession, output) as run:
        run.write_table("roads", road_map.roads)
        run.write_table("junctions", road_map.junctions)
        run.write_table("road_cells", road_map.cells)
        return run.write_table("legs", road_map.legs)


def road_network(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    tz: str = LOCAL_ZONE
) -> DataFrame:
    """Infer the road network, write `roads`, `junctions` and `road_cells`, and return the map-matched trip legs."""
    return _write_road_map(inputs.read_track(spark, tables, tz), output)


def route_anomalies(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Compare each trip between two zones with the typical route to detect detours and unusual stops."""
    return routes.detect_route_anomalies(inputs.read_track(spark, tables, tz))


def haul_road_network(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    tz: str = LOCAL_ZONE
) -> DataFrame:
    """Infer the road network between line-haul depots and return the map-matched trip legs; see `road_network`."""
    return _write_road_map(inputs.read_haul_track(spark, tables, tz), output)


def haul_route_anomalies(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Compare each line-haul trip with the typical routes and stops between its depots."""
    return routes.detect_route_anomalies(inputs.read_haul_track(spark, tables, tz))
