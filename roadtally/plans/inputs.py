"""Typed views of the input tables, shared by the standard jobs.

Parsing dominates the cost of a report, so `tables` may also point to the ingest jobs' output as `typed_messages`,
`typed_points`, `typed_notifications` and `typed_packets`. Reports then read those instead of the raw feeds.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics.fuel import LEG_DETAIL_COLUMNS, fuel_legs
from roadtally.analytics.tracks import clean_track
from roadtally.counters.daily import count_notifications
from roadtally.counters.table import add_counts
from roadtally.functions.clock import LOCAL_ZONE
from roadtally.ingest.notifications import (
    Standards,
    parse_valid_notifications,
    parse_notifications,
    union_feeds,
)
from roadtally.ingest.packets import counted_packets, parse_packets
from roadtally.ingest.telemetry import MEASURES, parse_valid_messages, explode_points
from roadtally.operators.lineage import checkpoint, stage
from roadtally.operators.slices import compute_range_boundaries
from roadtally.positions.fuel_rate import with_fuel_rate
from roadtally.sinks.runs import IS_ACCEPTED, JobRun
from roadtally.sources.tables import Tables, resolve_table, read_feed, read_table

# Bundle feeds in tie-break order for equal arrival times. Each is read from the table `<feed>_bundles`.
BUNDLE_FEEDS = ("heartbeat", "fault")

MOTION_COLUMNS = ("lon", "lat", "v")


def _is_table_provided(tables: Tables, name: str) -> bool:
    return isinstance(tables, Mapping) and name in tables


def _read_typed(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.filter(IS_ACCEPTED) if "verdict" in df.columns else df


def read_raw_messages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Parse valid messages from the raw feed, including the GPS arrays that `typed_messages` omits."""
    return parse_valid_messages(read_feed(spark, tables, "telemetry"))


def read_messages(spark: SparkSession, tables: Tables) -> DataFrame:
    if _is_table_provided(tables, "typed_messages"):
        return _read_typed(spark, tables["typed_messages"])
    return read_raw_messages(spark, tables)


def read_messages_with_fuel_rate(spark: SparkSession, tables: Tables) -> DataFrame:
    messages = read_messages(spark, tables).select(
        "seq", "received_at", "device_id", "fuel", "odometer"
    )
    materialized_df = (
        messages if _is_table_provided(tables, "typed_messages") else stage(messages)
    )
    return with_fuel_rate(
        materialized_df, compute_range_boundaries(materialized_df, "seq")
    )


def read_points(
    spark: SparkSession,
    tables: Tables,
    tz: str,
    measures: Sequence[str] = MOTION_COLUMNS,
) -> DataFrame:
    if _is_table_provided(tables, "typed_points"):
        return _read_typed(spark, tables["typed_points"])
    return explode_points(read_raw_messages(spark, tables), tz, measures)


def read_track(
    spark: SparkSession,
    tables: Tables,
    tz: str,
    detail_cols: Sequence[str] = MOTION_COLUMNS,
) -> DataFrame:
    """Read the cleaned track with only the given detail columns, skipping conversion of unused measures."""
    measures = [name for name in MEASURES if name in (*MOTION_COLUMNS, *detail_cols)]
    return clean_track(read_points(spark, tables, tz, measures), detail_cols)


def read_haul_track(spark: SparkSession, tables: Tables, tz: str) -> DataFrame:
    """Read the cleaned track of the line-haul fleet, whose feed has the same schema as the main telemetry feed."""
    return read_track(spark, {"telemetry": resolve_table(tables, "haul_telemetry")}, tz)


def legs(spark: SparkSession, tables: Tables, tz: str) -> DataFrame:
    return fuel_legs(read_track(spark, tables, tz, LEG_DETAIL_COLUMNS))


def read_bundles(
    spark: SparkSession, tables: Tables, feeds: Sequence[str] = BUNDLE_FEEDS
) -> DataFrame:
    return union_feeds(
        {feed: read_feed(spark, tables, f"{feed}_bundles") for feed in feeds}
    )


def read_notifications(
    spark: SparkSession, tables: Tables, tz: str = LOCAL_ZONE
) -> DataFrame:
    if _is_table_provided(tables, "typed_notifications"):
        return _read_typed(spark, tables["typed_notifications"])
    return parse_valid_notifications(read_bundles(spark, tables), tz)


def read_packets(
    spark: SparkSession, tables: Tables, tz: str = LOCAL_ZONE
) -> DataFrame:
    if _is_table_provided(tables, "typed_packets"):
        return _read_typed(spark, tables["typed_packets"])
    return counted_packets(read_feed(spark, tables, "packets"), tz)


def compute_current_counters(spark: SparkSession, tables: Tables, tz: str) -> DataFrame:
    """Return the stored notification counters incremented by the counts from the feeds."""
    counts = checkpoint(count_notifications(read_notifications(spark, tables, tz)))
    return add_counts(read_table(spark, tables, "notification_counters"), counts)


def ingest_notifications(
    run: JobRun, merged_bundles: DataFrame, tz: str, standards: Standards
) -> DataFrame:
    """Parse bundles into the run directory, quarantining invalid bundles and lines."""
    return run.triage(
        "notifications", parse_notifications(merged_bundles, tz, standards).drop("line")
    )


def ingest_packets(run: JobRun, feed: DataFrame, *parse_args) -> DataFrame:
    """Parse packets into the run directory, separating out invalid and ignored packets; see `parse_packets`."""
    parsed_df = parse_packets(run.counting("input_packets", feed), *parse_args)
    return run.triage("packets", parsed_df, ignored=parsed_df["status"] == "ignored")
