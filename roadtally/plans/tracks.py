"""Reports on vehicle routes and driving behaviour."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import convoys as convoy_search
from roadtally.analytics import tracks
from roadtally.functions.clock import (
    LOCAL_ZONE,
    timestamp_literal,
    default_to_now,
    seconds_between,
)
from roadtally.ingest.telemetry import STATUS_CHANNELS
from roadtally.plans import inputs
from roadtally.positions.vehicles import with_vehicle
from roadtally.sources.tables import Tables, read_table


def clean_track(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Return each vehicle's track without failed GPS fixes, invalid timestamps or duplicate points."""
    return inputs.read_track(spark, tables, tz, tracks.TRACK_DETAIL_COLUMNS)


def latest_positions(
    spark: SparkSession,
    tables: Tables,
    *,
    as_of: datetime | None = None,
    tz: str = LOCAL_ZONE
) -> DataFrame:
    """Return each vehicle's latest position and its age, along with the vehicle's plate and status."""
    latest_df = with_vehicle(
        tracks.get_latest_points(inputs.read_points(spark, tables, tz)),
        read_table(spark, tables, "vehicles"),
    )
    age_seconds = seconds_between("ts", timestamp_literal(default_to_now(as_of))).alias(
        "age_seconds"
    )
    return latest_df.select(
        "vclid", "plate", "imei", "ts", "lon", "lat", "v", "engine", age_seconds
    )


def trips(spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE) -> DataFrame:
    """Return each vehicle's trips with their start and end points, distance and maximum speed."""
    return tracks.build_trips(inputs.read_track(spark, tables, tz))


def idle_periods(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Find periods of at least three minutes in which a vehicle was stationary with its engine running."""
    return tracks.find_idle_periods(
        inputs.read_track(spark, tables, tz, [*inputs.MOTION_COLUMNS, "engine"])
    )


def speeding_episodes(
    spark: SparkSession, tables: Tables, *, limit_kmh: float = 80, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Return speeding episodes lasting at least one minute, with the plate and peak speed."""
    episodes_df = tracks.find_speeding_episodes(
        inputs.read_track(spark, tables, tz), limit_kmh
    )
    enriched_df = with_vehicle(episodes_df, read_table(spark, tables, "vehicles"))
    return enriched_df.select(
        "vclid", "start_ts", "end_ts", "plate", "max_v", "peak_lon", "peak_lat"
    )


def open_door_driving(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Find track segments driven with the door open, which suggest unsecured cargo or a faulty sensor."""
    return tracks.detect_open_door_driving(
        inputs.read_track(spark, tables, tz, [*inputs.MOTION_COLUMNS, "gate_state"])
    )


def driving_stints(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Find driving stints separated by breaks of over twenty minutes, flagging stints longer than four hours."""
    return tracks.find_driving_stints(inputs.read_track(spark, tables, tz, ["v"]))


def status_changes(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Return each door, engine and ignition state change, with its location and the previous state's duration."""
    return tracks.detect_status_changes(
        inputs.read_track(spark, tables, tz, ["lon", "lat", *STATUS_CHANNELS])
    )


def gps_jumps(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Find GPS outliers where the position jumps off the route and back."""
    return tracks.find_gps_jumps(inputs.read_track(spark, tables, tz, ["lon", "lat"]))


def track_resample(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Resample all trips to aligned one-minute intervals, for playback and for comparing vehicles."""
    return tracks.resample(inputs.read_track(spark, tables, tz))


def track_simplify(
    spark: SparkSession,
    tables: Tables,
    *,
    tolerance_m: float = 50,
    tz: str = LOCAL_ZONE
) -> DataFrame:
    """Simplify each trip to the points needed to draw it within `tolerance_m` metres."""
    return tracks.simplify_trips(
        inputs.read_track(spark, tables, tz, ["lon", "lat"]), tolerance_m
    )


def traffic_grid(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate vehicle traffic and speed by grid cell and hour of day."""
    return tracks.build_traffic_grid(inputs.read_track(spark, tables, tz), tz)


def convoys(spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE) -> DataFrame:
    """Find vehicle pairs that drove within 200 m of each other for at least ten minutes in a day."""
    return convoy_search.detect_convoys(track_resample(spark, tables, tz=tz), tz)
