"""Streaming alerts and monitoring for vehicles and feeds."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.analytics.delivery import match_heartbeats
from roadtally.functions.clock import HOUR, MICROS_PER_SECOND, add_seconds
from roadtally.ingest.notifications import (
    UNKNOWN_SENDER,
    parse_valid_notifications,
    union_feeds,
)
from roadtally.ingest.packets import Decoder, decode_json, parse_packets
from roadtally.operators.folding import MergeRule
from roadtally.operators.lineage import cached
from roadtally.operators.runs import sessionize
from roadtally.sinks import LoadId
from roadtally.sinks.stored_table import StoredTable, utc_day_partition
from roadtally.streaming.runner import start


def _get_arrival_range(batch_df: DataFrame) -> tuple[int | None, int | None]:
    """Return the batch's minimum and maximum `received_at` in epoch microseconds."""
    return batch_df.selectExpr(
        "unix_micros(min(received_at))", "unix_micros(max(received_at))"
    ).first()


def start_fault_bursts(
    packets: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window_hours: int = 6,
    min_faults: int = 6,
    decoder: Decoder = decode_json,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `<output>/alerts` with the hourly sliding windows in which a vehicle's fault count reaches `min_faults`.

    Arbitrarily late faults still count, so windows are never finalized. Each batch appends its partial sums
    per window, and the table exposes only the windows whose totals reach the threshold.
    """
    merge_rule = MergeRule(
        ["vclid", "window_start"],
        sums=["packets", "faults"],
        shown=f"faults >= {min_faults:d}",
    )
    schema = "vclid string, window_start timestamp, packets bigint, faults bigint"
    alerts_table = StoredTable(
        packets.sparkSession,
        f"{output}/alerts",
        schema,
        utc_day_partition("window_start"),
        merge_rule,
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        alerts_table.append(
            batch_df.groupBy(*merge_rule.keys).agg(
                *(F.sum(name).alias(name) for name in merge_rule.sums)
            ),
            load_id,
        )

    windowed_faults_df = (
        parse_packets(packets, decoder=decoder)
        .filter("fault_count > 0 AND vclid IS NOT NULL")
        .select(
            "vclid",
            "fault_count",
            F.window("sent_at", f"{window_hours} hours", "1 hour"),
        )
        .selectExpr(
            "vclid",
            "window.start AS window_start",
            "1L AS packets",
            "bigint(fault_count) AS faults",
        )
    )
    return start(windowed_faults_df, process_batch, checkpoint, interval)


def start_silence_alerts(
    packets: DataFrame,
    output: str,
    checkpoint: str,
    *,
    silence_seconds: int = 12 * HOUR,
    decoder: Decoder = decode_json,
    interval: str | None = None,
) -> StreamingQuery:
    """Write an alert to `<output>/alerts` when no packet arrives from a vehicle for more than `silence_seconds`.

    Stream time is the feed's latest `received_at`. An alert is raised as soon as stream time passes its
    `alert_at`, and `resumed_at` is set when the vehicle's next packet arrives.
    """
    spark = packets.sparkSession
    schema = "vclid string, last_heard_at timestamp"
    last_heard_table = StoredTable(
        spark,
        f"{output}/last_heard",
        schema,
        fold=MergeRule(["vclid"]),
        sort_by="vclid",
    )
    schema = f"{schema}, alert_at timestamp, resumed_at timestamp"
    merge_rule = MergeRule(["vclid", "last_heard_at"])
    alerts_table = StoredTable(
        spark,
        f"{output}/alerts",
        schema,
        utc_day_partition("last_heard_at"),
        merge_rule,
    )
    alert_at = add_seconds("last_heard_at", silence_seconds)
    next_session_start = F.lead("first_at").over(
        Window.partitionBy("vclid").orderBy("first_at")
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        first_arrival, last_arrival = _get_arrival_range(batch_df)
        if first_arrival is None:
            return
        prev_stream_time = last_heard_table.properties.get("clock", first_arrival)
        stream_time = max(prev_stream_time, last_arrival)
        timeout_bounds = (
            F.timestamp_micros(F.lit(micros - silence_seconds * MICROS_PER_SECOND))
            for micros in (prev_stream_time, stream_time - 1)
        )
        is_newly_timed_out = F.col("last_heard_at").between(*timeout_bounds)
        affected_df = batch_df.union(
            last_heard_table.unfolded()
            .filter(is_newly_timed_out)
            .select("vclid", "last_heard_at")
        )
        arrivals_df = batch_df.filter("vclid IS NOT NULL").union(
            last_heard_table.matching(affected_df, ["vclid"])
        )
        gaps_df = sessionize(
            arrivals_df, ["vclid"], "received_at", "received_at", silence_seconds
        ).select(
            "vclid",
            F.col("last_at").alias("last_heard_at"),
            next_session_start.alias("resumed_at"),
        )
        with cached(gaps_df):
            alert_updates_df = gaps_df.filter(
                F.isnotnull("resumed_at") | is_newly_timed_out
            ).withColumn("alert_at", alert_at)
            alerts_table.append(alert_updates_df, load_id)
            last_heard_table.append(
                gaps_df.filter("resumed_at IS NULL"), load_id, {"clock": stream_time}
            )

    return start(
        parse_packets(packets, decoder=decoder).select("vclid", "received_at"),
        process_batch,
        checkpoint,
        interval,
    )


def start_heartbeat_match(
    packets: DataFrame,
    bundles: Mapping[str, DataFrame],
    output: str,
    checkpoint: str,
    *,
    within_seconds: int = 6 * HOUR,
    decoder: Decoder = decode_json,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `<output>/matches` with each heartbeat packet's matching notification count and delivery delay.

    A packet's row is written immediately and upserted when a notification with the same vehicle and event time arrives.
    Spark's stream-stream outer join would not emit an unmatched packet until the watermark had passed it.
    """
    spark = packets.sparkSession
    join_keys = ["vclid", "sent_at"]
    arrival_schema = "vclid string, sent_at timestamp, received_at timestamp"
    day_partition = utc_day_partition("sent_at")
    schema = f"seq bigint, {arrival_schema}, matches bigint, delay_ms bigint"
    matches_table = StoredTable(
        spark,
        f"{output}/matches",
        schema,
        day_partition,
        MergeRule(["seq", *join_keys]),
        sort_by="sent_at",
    )
    notifications_table = StoredTable(
        spark,
        f"{output}/notified",
        f"{arrival_schema}, count bigint",
        day_partition,
        sort_by="sent_at",
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if matches_table.holds(load_id):
            return
        notifications_df = batch_df.filter("seq IS NULL")
        notifications_table.append(
            notifications_df.groupBy(*join_keys, "received_at").count(), load_id
        )
        stored_packets_df = matches_table.matching(notifications_df, join_keys).select(
            *batch_df.columns
        )
        affected_df = stored_packets_df.union(batch_df.filter("seq IS NOT NULL"))
        matches_table.append(
            match_heartbeats(
                affected_df,
                notifications_table.matching(batch_df, join_keys),
                within_seconds,
            ),
            load_id,
        )

    heartbeat_packets_df = parse_packets(packets, decoder=decoder).filter(
        "status = 'HB'"
    )
    heartbeat_notifications_df = parse_valid_notifications(union_feeds(bundles)).filter(
        "type = 'HB'"
    )
    arrivals_df = heartbeat_packets_df.select(
        "seq", "vclid", "sent_at", "received_at"
    ).union(
        heartbeat_notifications_df.selectExpr(
            "NULL AS seq", "vclid", "occurred_at", "received_at"
        )
    )
    return start(
        arrivals_df.filter(F.col("vclid") != UNKNOWN_SENDER),
        process_batch,
        checkpoint,
        interval,
    )


def start_throughput(
    feeds: Mapping[str, DataFrame],
    output: str,
    checkpoint: str,
    *,
    window: str = "5 minutes",
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain `<output>/throughput` with each raw feed's message and byte counts per `received_at` window.

    Each batch appends partial sums and maxima, so arbitrarily late messages still count toward their window.
    """
    metrics = {
        "messages": "count(*)",
        "null_messages": "count_if(bytes IS NULL)",
        "total_bytes": "sum(coalesce(bytes, 0))",
        "max_bytes": "max(coalesce(bytes, 0))",
    }
    message_size = F.octet_length("value").cast("bigint").alias("bytes")
    sizes_df = reduce(
        DataFrame.union,
        (
            feed_df.select(F.lit(name).alias("source"), "received_at", message_size)
            for name, feed_df in feeds.items()
        ),
    )
    schema = "source string, window_start timestamp, " + ", ".join(
        f"{name} bigint" for name in metrics
    )
    merge_rule = MergeRule(
        ["source", "window_start"],
        sums=["messages", "null_messages", "total_bytes"],
        maxima=["max_bytes"],
    )
    table = StoredTable(
        sizes_df.sparkSession,
        f"{output}/throughput",
        schema,
        utc_day_partition("window_start"),
        merge_rule,
    )

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        agg_exprs = (F.expr(sql_expr).alias(name) for name, sql_expr in metrics.items())
        totals_df = batch_df.groupBy("source", F.window("received_at", window)).agg(
            *agg_exprs
        )
        table.append(
            totals_df.withColumn("window_start", F.col("window.start")), load_id
        )

    return start(sizes_df, process_batch, checkpoint, interval)
