"""Data quality reports for the feeds: rejected, late, duplicate and missing records."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.counters.daily import sender_id
from roadtally.functions.clock import (
    DAY,
    HOUR,
    LOCAL_ZONE,
    MICROS_PER_SECOND,
    MINUTE,
    local_date,
    local_day,
    micros_between,
    millis_between,
)
from roadtally.ingest.channels import parse_channel_map, get_first_sample, sample_number
from roadtally.ingest.notifications import (
    UNKNOWN_SENDER,
    explode_all_lines,
    parse_lines,
)
from roadtally.operators.lineage import checkpoint, evaluate_once
from roadtally.operators.lookup import LookupTable
from roadtally.operators.ordered import with_row_number

# Maps each lag band to its exclusive upper bound in seconds.
LAG_BANDS = {"ahead": 0, "minute": MINUTE, "hour": HOUR, "day": DAY, "week": 7 * DAY}

SKETCH_LG_SIZE = 14
MAX_TRACKED_SENDERS = 4_096


def _union_with_source(tables: Mapping[str, DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("source"), "*") for name, df in tables.items()),
    )


def summarize_feed_quality(
    messages: DataFrame, bundles: DataFrame, packets: DataFrame, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Count records by source, arrival day and validation status (`verdict`).

    Takes parsed messages and packets, and the merged raw bundle feeds. Bundles are decompressed only once:
    each line emits its own status, and the first line also emits the status of its bundle.
    """
    statuses = _union_with_source(
        {
            "telemetry": messages.selectExpr(
                "coalesce(error, 'ok') AS verdict", "received_at"
            ),
            "packets": packets.select("status", "received_at"),
        }
    )
    bundle_status_sql = "CASE WHEN error = 'bad_bundle' THEN error WHEN coalesce(line_no, 0) = 0 THEN 'ok' END"
    line_status_sql = "IF(line_no IS NULL OR blank, NULL, coalesce(error, 'ok'))"
    bundle_and_line_statuses = parse_lines(explode_all_lines(bundles), tz).selectExpr(
        f"stack(2, feed || '_bundles', {bundle_status_sql}, 'notifications', {line_status_sql})",
        "received_at",
    )
    return (
        statuses.union(bundle_and_line_statuses)
        .filter("verdict IS NOT NULL")
        .groupBy(
            "source", local_day("received_at", tz).alias("received_day"), "verdict"
        )
        .agg(F.count("*").alias("records"))
        .withColumn(
            "share",
            F.col("records")
            / F.sum("records").over(Window.partitionBy("source", "received_day")),
        )
    )


def profile_channels(feed: DataFrame) -> DataFrame:
    """Profile each raw telemetry channel, counting how often it is present, has a sample and has a numeric value."""
    channels = evaluate_once(feed, channels=parse_channel_map("value")).selectExpr(
        "received_at",
        "map_keys(channels) AS names",
        "posexplode_outer(channels) AS (place, channel, samples)",
    )
    is_last_occurrence = (
        "array_position(reverse(names), channel) = array_size(names) - place"
    )
    samples = evaluate_once(
        channels.filter(is_last_occurrence), sample=get_first_sample("samples")
    )
    return (
        evaluate_once(samples, number=sample_number("sample"))
        .groupBy("channel")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(sample) AS sampled"),
            F.expr("count(number) AS numeric"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
            F.expr("min(received_at) AS first_received_at"),
        )
    )


def find_redeliveries(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find rows that duplicate an earlier payload in the same raw feed. Shuffles SHA-256 digests instead of payloads."""
    columns = ["seq", "received_at", "unhex(sha2(value, 256)) AS digest"]
    keys = ["source", "digest"]
    digests = {
        name: feed.filter("value IS NOT NULL").selectExpr(*columns)
        for name, feed in feeds.items()
    }
    deliveries = checkpoint(_union_with_source(digests))
    first_deliveries = deliveries.groupBy(*keys).agg(
        F.expr("min(seq) AS first_seq"),
        F.expr("min_by(received_at, seq) AS first_at"),
        F.expr("count(*) AS copies"),
    )
    duplicates = (
        LookupTable(first_deliveries.filter("copies > 1"), keys)
        .attach(deliveries)
        .filter("seq > first_seq")
    )
    return with_row_number(
        duplicates.drop("digest"), ["source", "first_seq"], ["seq"], "copy_no"
    ).select(
        "source",
        "seq",
        "first_seq",
        "copy_no",
        millis_between("first_at", "received_at").alias("delay_ms"),
    )


def summarize_late_arrivals(
    events_by_source: Mapping[str, DataFrame], tz: str = LOCAL_ZONE
) -> DataFrame:
    """Count events (`event_at`, `received_at`) per source and lag band, and how many arrived on a later local day."""
    band_cases_sql = " ".join(
        f"WHEN lag < {seconds * MICROS_PER_SECOND} THEN '{name}'"
        for name, seconds in LAG_BANDS.items()
    )
    is_from_earlier_day = local_date("event_at", tz) < local_date("received_at", tz)
    return (
        _union_with_source(
            {
                name: df.select("event_at", "received_at")
                for name, df in events_by_source.items()
            }
        )
        .filter("event_at IS NOT NULL")
        .withColumn("lag", micros_between("event_at", "received_at"))
        .groupBy("source", F.expr(f"CASE {band_cases_sql} ELSE 'older' END AS band"))
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_from_earlier_day).alias("earlier_day"),
        )
    )


def reconcile_counts(
    notification_counters: DataFrame, packet_counters: DataFrame
) -> DataFrame:
    """Reconcile notification and packet counters per `flag`, returning both amounts, their difference and a status."""
    keys = ["flag", "vclid", "datetime", "type"]
    combined = notification_counters.selectExpr(
        *keys, "amount AS notified", "0L AS packeted"
    ).union(
        packet_counters.withColumn("vclid", sender_id()).selectExpr(
            *keys, "0L", "amount"
        )
    )
    status_sql = """
        CASE WHEN packeted = 0 THEN 'notifications_only' WHEN notified = 0 THEN 'packets_only'
             WHEN notified = packeted THEN 'equal' ELSE 'different' END AS status
    """
    totals = combined.groupBy(*keys).agg(
        F.expr("sum(notified) AS notified"), F.expr("sum(packeted) AS packeted")
    )
    return totals.selectExpr("*", "notified - packeted AS difference", status_sql)


def _union_feed_events(notifications: DataFrame, packets: DataFrame) -> DataFrame:
    packet_events = packets.filter("status = 'HB' OR fault_count > 0")
    combined = notifications.selectExpr(
        "vclid",
        "occurred_at AS event_at",
        "type",
        "datetime",
        "received_at",
        "true AS is_notified",
    ).union(
        packet_events.selectExpr(
            "vclid", "sent_at", "status", "datetime", "received_at", "false"
        )
    )
    return combined.filter(F.col("vclid") != UNKNOWN_SENDER)


def find_missing_events(notifications: DataFrame, packets: DataFrame) -> DataFrame:
    """Find events, keyed by vehicle, timestamp and type, that appear in only one of the two feeds."""
    return (
        _union_feed_events(notifications, packets)
        .groupBy("vclid", "event_at", "type")
        .agg(
            F.expr(
                "CASE WHEN bool_and(is_notified) THEN 'packets' WHEN NOT bool_or(is_notified) THEN 'notifications' END"
            ).alias("missing_from"),
            F.min("received_at").alias("first_received_at"),
        )
        .filter("missing_from IS NOT NULL")
    )


def estimate_feed_overlap(notifications: DataFrame, packets: DataFrame) -> DataFrame:
    """Estimate daily distinct events in the feeds' union and intersection. Only two theta sketches per day are shuffled."""
    events = _union_feed_events(notifications, packets).withColumn(
        "event", F.xxhash64("vclid", "event_at", "type")
    )
    sketches = events.groupBy("datetime").agg(
        F.theta_sketch_agg(
            F.expr("IF(is_notified, event, NULL)"), SKETCH_LG_SIZE
        ).alias("a"),
        F.theta_sketch_agg(
            F.expr("IF(is_notified, NULL, event)"), SKETCH_LG_SIZE
        ).alias("b"),
    )
    return sketches.selectExpr(
        "datetime",
        "theta_sketch_estimate(a) AS notified",
        "theta_sketch_estimate(b) AS packeted",
        f"theta_sketch_estimate(theta_union(a, b, {SKETCH_LG_SIZE})) AS in_either",
        "theta_sketch_estimate(theta_intersection(a, b)) AS in_both",
    )


def find_heavy_hitters(
    feed: DataFrame, tz: str = LOCAL_ZONE, min_share: float = 0.02
) -> DataFrame:
    """Find device keys that account for at least `min_share` of a day's telemetry, using a frequent-items sketch.

    Payloads are not read. The sketch may overcount a key by up to 0.1% of the day's messages, but never
    undercounts, so there are no false negatives.
    """
    top_keys = F.expr(
        f"approx_top_k(device_key, {int(2 / min_share)}, {max(MAX_TRACKED_SENDERS, int(80 / min_share))})"
    )
    return (
        feed.filter("device_key IS NOT NULL")
        .groupBy(local_day("received_at", tz).alias("received_day"))
        .agg(top_keys.alias("leaders"), F.count("*").alias("day_messages"))
        .selectExpr(
            "received_day", "inline(leaders) AS (device_key, messages)", "day_messages"
        )
        .filter(F.expr("messages / day_messages") >= min_share)
    )
