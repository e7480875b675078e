"""Fleet-wide reports on vehicle activity, emission standards and reporting gaps."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.analytics.tracks import STATIONARY_THRESHOLD_KMH
from roadtally.functions.clock import (
    HOUR,
    LOCAL_ZONE,
    add_seconds,
    clock_is_plausible,
    timestamp_literal,
    local_day,
    millis_between,
    period_index,
    seconds_between,
)
from roadtally.ingest.notifications import UNKNOWN_SENDER
from roadtally.operators.components import with_component
from roadtally.operators.lookup import LookupTable
from roadtally.operators.ordered import with_adjacent, with_running
from roadtally.operators.picking import last_per_key
from roadtally.operators.runs import find_runs, sessionize
from roadtally.operators.slices import slice_by_range, slice_by_time

SKETCH_LG_SIZE = 14

_AMOUNT_BY_TYPE_EXPRS = (
    "IF(type = 'HB', amount, 0) AS heartbeats",
    "IF(type = 'FC', amount, 0) AS faults",
)


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different measure columns. Summing the result per key gives an outer join in one shuffle."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_vehicle_standards(notifications: DataFrame) -> DataFrame:
    """Return each vehicle's most frequently reported emission standard, preferring the newer standard on ties."""
    standard_counts = notifications.filter("gj <> ''").groupBy("vclid", "gj").count()
    return last_per_key(standard_counts, ["vclid"], ["count", "gj"]).drop("count")


def detect_standard_changes(notifications: DataFrame) -> DataFrame:
    """Find changes in each vehicle's reported standard, with the number of distinct timestamps in the new run."""
    reported = notifications.filter(
        (F.col("gj") != "") & (F.col("vclid") != UNKNOWN_SENDER)
    )
    per_timestamp = reported.groupBy("vclid", "occurred_at").agg(
        F.max("gj").alias("gj")
    )
    runs = find_runs(
        slice_by_time(per_timestamp, "occurred_at", HOUR),
        ["vclid"],
        "occurred_at",
        same=["gj"],
    )
    return (
        with_adjacent(
            slice_by_time(runs, "first_at", HOUR),
            ["vclid"],
            "first_at",
            previous=["gj"],
        )
        .filter("prev_gj IS NOT NULL")
        .selectExpr(
            "vclid",
            "first_at AS changed_at",
            "prev_gj AS old_gj",
            "gj AS new_gj",
            "rows AS instants",
        )
    )


def summarize_vehicle_days(
    trips: DataFrame, economy: DataFrame, counters: DataFrame, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Sum trips, distance, fuel, heartbeats and faults per vehicle and day. Unmeasured distance and fuel are null."""
    trip_metrics = trips.select(
        "vclid",
        local_day("start_ts", tz).alias("datetime"),
        F.lit(1).alias("trips"),
        seconds_between("start_ts", "end_ts").alias("trip_seconds"),
    )
    event_counts = counters.selectExpr("vclid", "datetime", *_AMOUNT_BY_TYPE_EXPRS)
    facts = _union_by_name(
        trip_metrics, economy.select("vclid", "datetime", "km", "litres"), event_counts
    )
    totals = facts.groupBy("vclid", "datetime").agg(
        *(F.sum(name).alias(name) for name in facts.columns[2:])
    )
    return totals.fillna(0, ["trips", "trip_seconds", "heartbeats", "faults"])


def classify_vehicle_coverage(
    register: DataFrame,
    messages: DataFrame,
    notifications: DataFrame,
    packets: DataFrame,
    as_of: datetime,
    silent_hours: int = 48,
) -> DataFrame:
    """Classify each vehicle id in the register or any feed as `unregistered`, `never_heard`, `silent` or `active`."""
    feeds = {"messages": messages, "notifications": notifications, "packets": packets}
    feed_arrivals = (
        df.selectExpr("vclid", "received_at", f"true AS {name}")
        for name, df in feeds.items()
    )
    status = (
        F.when(F.count("registered") == 0, "unregistered")
        .when(F.count("received_at") == 0, "never_heard")
        .when(
            add_seconds(F.max("received_at"), silent_hours * HOUR)
            < timestamp_literal(as_of),
            "silent",
        )
        .otherwise("active")
    )
    return (
        _union_by_name(
            register.selectExpr("vcl_id AS vclid", "true AS registered"), *feed_arrivals
        )
        .filter("vclid IS NOT NULL")
        .groupBy("vclid")
        .agg(
            *(F.count(name).alias(name) for name in feeds),
            F.max("received_at").alias("last_received_at"),
            status.alias("status"),
        )
    )


def roll_up_counters(counters: DataFrame) -> DataFrame:
    """Roll up heartbeat, fault and vehicle counts by day and standard, by day, by standard and overall.

    Each level is pre-aggregated per vehicle, which reduces the exact distinct counts to plain counts.
    """
    levels = {
        "day_standard": ["datetime", "gj"],
        "day": ["datetime"],
        "standard": ["gj"],
        "total": [],
    }
    per_vehicle = (
        counters.selectExpr("vclid", "datetime", "gj", "type", *_AMOUNT_BY_TYPE_EXPRS)
        .groupingSets(
            [["vclid", *columns] for columns in levels.values()],
            "vclid",
            "datetime",
            "gj",
        )
        .agg(
            F.get(F.lit(list(levels)), F.grouping_id().cast("int")).alias("level"),
            F.expr("sum(heartbeats) AS heartbeats"),
            F.expr("sum(faults) AS faults"),
            F.expr("bool_or(type = 'FC') AS is_faulty"),
        )
    )
    return per_vehicle.groupBy("level", "datetime", "gj").agg(
        F.expr("sum(heartbeats) AS heartbeats"),
        F.expr("sum(faults) AS faults"),
        F.expr("count(*) AS vehicles"),
        F.expr("count_if(is_faulty) AS faulty_vehicles"),
    )


def find_heartbeat_gaps(
    packets: DataFrame, track: DataFrame, min_gap: int = 12 * HOUR
) -> DataFrame:
    """Find gaps between each vehicle's heartbeats and count its moving points during each gap.

    Gaps and points are joined on time buckets of `min_gap` seconds. At most two of a vehicle's gaps overlap
    a bucket, so each point is compared with at most two gaps.
    """
    heartbeats = packets.filter("status = 'HB' AND vclid IS NOT NULL").filter(
        clock_is_plausible("sent_at")
    )
    next_session_start = F.lead("first_at").over(
        Window.partitionBy("vclid").orderBy("first_at")
    )
    gaps = (
        sessionize(heartbeats, ["vclid"], "sent_at", "sent_at", min_gap)
        .select(
            "vclid",
            F.col("last_at").alias("gap_start"),
            next_session_start.alias("gap_end"),
        )
        .filter("gap_end IS NOT NULL")
        .withColumn(
            "period",
            F.explode(
                F.sequence(
                    period_index("gap_start", min_gap), period_index("gap_end", min_gap)
                )
            ),
        )
    )
    moving_points = track.filter(F.col("v") >= STATIONARY_THRESHOLD_KMH).withColumn(
        "period", period_index("ts", min_gap)
    )
    return (
        gaps.join(moving_points, ["vclid", "period"], "left")
        .groupBy("vclid", "gap_start", "gap_end")
        .agg(
            millis_between("gap_start", "gap_end").alias("gap_ms"),
            F.expr("count_if(ts > gap_start AND ts < gap_end) AS moving_points"),
        )
    )


def build_daily_vehicle_sketches(notifications: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of reporting vehicles per day, about 8 KB regardless of fleet size.

    Ids are hashed first because the sketch ignores empty strings.
    """
    from_known_senders = notifications.filter(F.col("vclid") != UNKNOWN_SENDER)
    return from_known_senders.groupBy("datetime").agg(
        F.hll_sketch_agg(F.xxhash64("vclid"), SKETCH_LG_SIZE).alias("sketch")
    )


def estimate_active_vehicles(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct reporting vehicles for each day and for the seven-day window ending on that day."""
    window_end = F.expr("string(date_add(date(datetime), days_ago)) AS datetime")
    return (
        sketches.withColumn("days_ago", F.expr("explode(sequence(0, 6))"))
        .groupBy(window_end)
        .agg(
            F.expr(
                "max(IF(days_ago = 0, hll_sketch_estimate(sketch), NULL)) AS day_vehicles"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_vehicles"),
        )
        .filter("day_vehicles IS NOT NULL")
    )


def find_register_conflicts(history: DataFrame) -> DataFrame:
    """Find validity periods that start while other vehicles (`other_holders`) still hold the same plate or terminal.

    A running sum of assignments and releases per plate or terminal avoids comparing periods pairwise.
    Assignments at the same timestamp are ordered by ascending vehicle id.
    """
    keys = ["field", "value"]
    order_by = ["at", "change", "vclid"]
    periods = history.unpivot(
        ["vclid", "valid_from", "valid_to"], ["plate", "imei"], *keys
    ).filter("value <> ''")
    timeline = periods.selectExpr(
        "*", "stack(2, valid_from, 1, valid_to, -1) AS (at, change)"
    )
    timeline = slice_by_range(
        timeline.filter("change = 1 OR at IS NOT NULL"), keys, order_by
    )
    return (
        with_running(timeline, keys, order_by, {"holders": (F.sum, "change")})
        .filter("change = 1 AND holders > 1")
        .selectExpr(
            "vclid", *keys, "valid_from", "valid_to", "holders - 1 AS other_holders"
        )
    )


def find_identity_groups(register: DataFrame) -> DataFrame:
    """Find connected components of vehicle ids that ever shared a plate or terminal, directly or transitively."""
    entries = register.filter("vcl_id IS NOT NULL").withColumnRenamed("vcl_id", "vclid")
    identifiers = (
        entries.unpivot("vclid", ["vcl_no", "tmnlil_tmnl_id"], "kind", "mark")
        .filter("mark <> ''")
        .distinct()
    )
    min_id_lookup = LookupTable(
        identifiers.groupBy("kind", "mark").agg(F.min("vclid").alias("b")),
        ["kind", "mark"],
    )
    edges = min_id_lookup.attach(identifiers).selectExpr("vclid AS a", "b")
    members = with_component(
        entries.select("vclid").distinct(), "vclid", edges, "group_id"
    )
    group_size_lookup = LookupTable(
        members.groupBy("group_id").agg(F.count("*").alias("group_size")), ["group_id"]
    )
    return group_size_lookup.attach(members).select("vclid", "group_id", "group_size")
