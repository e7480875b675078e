"""Streaming jobs that maintain the latest vehicle positions and trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.analytics.tracks import TRIP_GAP, clean_track, get_latest_points
from roadtally.functions.clock import DAY, LOCAL_ZONE, add_seconds, period_index
from roadtally.ingest.telemetry import parse_valid_messages, explode_points
from roadtally.operators.folding import EARLIEST, MergeRule
from roadtally.operators.lineage import cached
from roadtally.operators.runs import sessionize
from roadtally.sinks import LoadId
from roadtally.sinks.stored_table import StoredTable, utc_day_partition
from roadtally.streaming.runner import start

_TRIP_MERGE_SPEC = MergeRule(["vclid", "start_ts", "end_ts", "max_v"], sums=["points"])


def _extract_points(telemetry: DataFrame, tz: str) -> DataFrame:
    messages_df = parse_valid_messages(telemetry).select(
        "seq", "received_at", "vclid", "engine", "positions", "altitudes"
    )
    return explode_points(messages_df, tz, ["lon", "lat", "v"]).drop("gpstime")


def start_latest_positions(
    telemetry: DataFrame,
    output: str,
    checkpoint: str,
    *,
    tz: str = LOCAL_ZONE,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each vehicle's latest point in `<output>/positions`. A late point never overwrites a newer one.

    Each batch appends its own latest points without reading the table, and the merge rule selects the latest by `ts`.
    """
    schema = "vclid string, ts timestamp, seq bigint, point_no int, lon double, lat double, v double, engine string"
    merge_rule = MergeRule(["vclid"], winner=f"struct(ts, {EARLIEST})")
    table = StoredTable(
        telemetry.sparkSession,
        f"{output}/positions",
        schema,
        fold=merge_rule,
        sort_by="vclid",
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.append(get_latest_points(batch_df), load_id)

    return start(_extract_points(telemetry, tz), process_batch, checkpoint, interval)


def start_trips(
    telemetry: DataFrame,
    output: str,
    checkpoint: str,
    *,
    tz: str = LOCAL_ZONE,
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the table `<output>/trips`. A late point can extend a stored trip or merge two trips.

    A second table tracks the (vehicle, timestamp) pairs already counted, to deduplicate points across batches.
    """
    spark = telemetry.sparkSession
    schema = "vclid string, start_ts timestamp, end_ts timestamp, points bigint, max_v double"
    trips_table = StoredTable(
        spark,
        f"{output}/trips",
        schema,
        period_index("end_ts", DAY),
        _TRIP_MERGE_SPEC,
        sort_by="end_ts",
    )
    point_key_schema = "vclid string, ts timestamp"
    counted_points_table = StoredTable(
        spark,
        f"{output}/counted_points",
        point_key_schema,
        utc_day_partition("ts"),
        sort_by="ts",
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(clean_track(batch_df, ["v"])) as track_df, cached(
            counted_points_table.unseen(track_df, ["vclid", "ts"])
        ) as new_points_df:
            trips_table.append(
                _compute_trip_deltas(trips_table, new_points_df), load_id
            )
            counted_points_table.append(new_points_df, load_id)

    return start(_extract_points(telemetry, tz), process_batch, checkpoint, interval)


def _compute_trip_deltas(trips_table: StoredTable, points_df: DataFrame) -> DataFrame:
    """Merge new points into their vehicles' recent trips, retracting the replaced trips with negative `points`."""
    lookback_start = add_seconds("ts", -TRIP_GAP)
    cutoff_seconds = points_df.agg(F.min(F.unix_seconds(lookback_start))).first()[0]
    if cutoff_seconds is None:
        return trips_table.read([])
    stored_trips_df = trips_table.read(
        [day for day in trips_table.parts if int(day) >= cutoff_seconds // DAY]
    )
    vehicle_cutoffs_df = points_df.groupBy("vclid").agg(
        F.min(lookback_start).alias("reach")
    )
    recent_trips_df = (
        stored_trips_df.filter(f"end_ts >= timestamp_seconds({cutoff_seconds})")
        .join(vehicle_cutoffs_df, "vclid")
        .filter("end_ts >= reach")
    )
    intervals_df = recent_trips_df.drop("reach").union(
        points_df.selectExpr("vclid", "ts", "ts", "1L", "v")
    )
    aggregations = {"points": (F.sum, "points"), "max_v": (F.max, "max_v")}
    merged_trips_df = sessionize(
        intervals_df, ["vclid"], "start_ts", "end_ts", TRIP_GAP, aggregations
    )
    return _TRIP_MERGE_SPEC(
        recent_trips_df.drop("reach")
        .withColumn("points", -F.col("points"))
        .union(merged_trips_df)
    )
