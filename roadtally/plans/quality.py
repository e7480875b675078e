"""Data quality reports for the feeds."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import quality
from roadtally.counters.daily import count_notifications, count_packets
from roadtally.functions.clock import LOCAL_ZONE
from roadtally.ingest.packets import parse_packets
from roadtally.ingest.telemetry import parse_messages
from roadtally.plans import inputs
from roadtally.sources.tables import FEED_SCHEMAS, Tables, read_feed, read_table


def feed_quality(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Summarize valid records and rejection reasons per feed and day."""
    messages = parse_messages(read_feed(spark, tables, "telemetry"))
    packets = parse_packets(read_feed(spark, tables, "packets"))
    return quality.summarize_feed_quality(
        messages, inputs.read_bundles(spark, tables), packets, tz
    )


def channel_profile(spark: SparkSession, tables: Tables) -> DataFrame:
    """Profile all telemetry channels, including unknown ones, reporting how often each holds a valid number."""
    return quality.profile_channels(read_feed(spark, tables, "telemetry"))


def redelivered_messages(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find duplicate payloads within each feed, which inflate counters and position output."""
    return quality.find_redeliveries(
        {name: read_table(spark, tables, name) for name in FEED_SCHEMAS}
    )


def late_arrivals(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Summarize arrival latency per feed and count events that arrive after their event day has ended."""
    events_by_feed = {
        "points": inputs.read_points(spark, tables, tz, measures=[]).withColumnRenamed(
            "ts", "event_at"
        ),
        "notifications": inputs.read_notifications(spark, tables).withColumnRenamed(
            "occurred_at", "event_at"
        ),
        "packets": inputs.read_packets(spark, tables).withColumnRenamed(
            "sent_at", "event_at"
        ),
    }
    return quality.summarize_late_arrivals(events_by_feed, tz)


def count_reconciliation(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Reconcile daily notification counts with daily packet counts to detect data loss on either side."""
    notification_counts = count_notifications(
        inputs.read_notifications(spark, tables, tz)
    )
    return quality.reconcile_counts(
        notification_counts, count_packets(inputs.read_packets(spark, tables, tz))
    )


def missing_events(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find heartbeats and fault reports present in only one of the two feeds, so they can be resent."""
    return quality.find_missing_events(
        inputs.read_notifications(spark, tables), inputs.read_packets(spark, tables)
    )


def feed_overlap_approx(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate the daily event overlap between the two feeds, as a cheap check before exact reconciliation."""
    return quality.estimate_feed_overlap(
        inputs.read_notifications(spark, tables, tz),
        inputs.read_packets(spark, tables, tz),
    )


def heavy_senders(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Find terminals that send at least 2% of a day's telemetry, in bounded memory and without parsing payloads."""
    return quality.find_heavy_hitters(read_table(spark, tables, "telemetry"), tz)
