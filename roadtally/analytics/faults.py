"""Fault code events and the maintenance reports derived from them."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.clock import DAY, clock_is_plausible, millis_between, parse_day
from roadtally.ingest.notifications import UNKNOWN_SENDER
from roadtally.operators.lineage import checkpoint
from roadtally.operators.lookup import LookupTable
from roadtally.operators.ordered import as_of_join, with_row_number
from roadtally.operators.runs import sessionize


def fault_events(packets: DataFrame) -> DataFrame:
    """Return fault events deduplicated by vehicle, timestamp and fault code.

    Implausible timestamps are dropped. `seq` identifies the first packet that reported the event.
    """
    return (
        packets.filter("status = 'FC' AND vclid IS NOT NULL")
        .filter(clock_is_plausible("sent_at"))
        .withColumn("fault_code", F.explode_outer("fault_codes"))
        .filter("fault_code IS NOT NULL")
        .groupBy("vclid", "sent_at", "fault_code", "datetime")
        .agg(F.min("seq").alias("seq"))
    )


def rank_vehicles_by_faults(counters: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` vehicles by fault count, with their share of that day's faults.

    Spark applies the top-N limit within each partition before the shuffle, so no task sorts a whole day.
    """
    faults = counters.filter(
        (F.col("type") == "FC") & (F.col("vclid") != UNKNOWN_SENDER)
    )
    faults = checkpoint(faults.select("datetime", "vclid", "amount"))
    rank = F.row_number().over(
        Window.partitionBy("datetime").orderBy(F.desc("amount"), "vclid")
    )
    top_vehicles = faults.withColumn("place", rank).filter(F.col("place") <= top_n)
    totals = faults.groupBy("datetime").agg(F.sum("amount").alias("total"))
    return (
        top_vehicles.join(totals, "datetime")
        .withColumn("share", F.expr("amount / total"))
        .drop("total")
    )


def count_codes_by_standard(events: DataFrame, standards: DataFrame) -> DataFrame:
    """Count the vehicles reporting each fault code per emission standard, and rank codes by that count descending."""
    per_vehicle = checkpoint(
        events.groupBy("vclid", "fault_code").agg(F.count("*").alias("events"))
    )
    enriched = (
        LookupTable(standards, ["vclid"]).attach(per_vehicle, "left").fillna({"gj": ""})
    )
    code_counts = enriched.groupBy("gj", "fault_code").agg(
        F.sum("events").alias("events"), F.count("*").alias("vehicles")
    )
    ranked = with_row_number(
        code_counts,
        ["gj"],
        [F.desc("vehicles"), F.desc("events"), "fault_code"],
        "place",
    )
    faulty_count_lookup = LookupTable(
        enriched.groupBy("gj").agg(F.count_distinct("vclid").alias("faulty")), ["gj"]
    )
    return faulty_count_lookup.attach(ranked).selectExpr(
        "gj",
        "fault_code",
        "events",
        "vehicles",
        "vehicles / faulty AS vehicle_share",
        "int(place) AS place",
    )


def sessionize_faults(events: DataFrame, max_gap: int = DAY) -> DataFrame:
    """Sessionize reports by vehicle and fault code, adding the gap since the previous session as `quiet_ms`."""
    keys = ["vclid", "fault_code"]
    sessions = sessionize(
        events, keys, "sent_at", "sent_at", max_gap, {"reports": (F.sum, F.lit(1))}
    )
    previous_end = F.lag("last_at").over(Window.partitionBy(*keys).orderBy("first_at"))
    return sessions.withColumn("quiet_ms", millis_between(previous_end, "first_at"))


def aggregate_vehicle_days(counters: DataFrame) -> DataFrame:
    """Aggregate counters with a known sender and valid date per vehicle and day. `day_no` is days since the Unix epoch.

    With one row per day, per-vehicle windows are bounded by the number of days, regardless of event volume.
    """
    dated = counters.withColumn("day_no", F.unix_date(parse_day("datetime")))
    return (
        dated.filter(F.isnotnull("day_no") & (F.col("vclid") != UNKNOWN_SENDER))
        .groupBy("vclid", "datetime", "day_no")
        .agg(
            F.expr("sum(IF(type = 'HB', amount, 0)) AS heartbeats"),
            F.expr("sum(IF(type = 'FC', amount, 0)) AS faults"),
            F.expr("bool_or(type = 'FC') AS is_faulty"),
        )
    )


def detect_fault_spikes(
    counters: DataFrame, min_faults: int = 10, factor: int = 3
) -> DataFrame:
    """Find days when a vehicle's fault count exceeds `factor` times its daily mean over the previous seven days."""
    previous_week_window = (
        Window.partitionBy("vclid").orderBy("day_no").rangeBetween(-7, -1)
    )
    return (
        aggregate_vehicle_days(counters.filter("type = 'FC'"))
        .withColumn(
            "previous_week",
            F.coalesce(F.sum("faults").over(previous_week_window), F.lit(0)),
        )
        .filter(
            (F.col("faults") >= min_faults)
            & (F.col("faults") * 7 > F.col("previous_week") * factor)
        )
        .select("vclid", "datetime", "faults", "previous_week")
    )


def locate_faults(events: DataFrame, track: DataFrame) -> DataFrame:
    """As-of join each fault to its vehicle's latest position and speed at or before it, adding that point's age."""
    faults = events.select("vclid", "sent_at", "fault_code")
    points = track.select("vclid", "ts", "lon", "lat", "v")
    return as_of_join(faults, points, ["vclid"], "sent_at", "ts").withColumn(
        "age_ms", millis_between("ts", "sent_at")
    )


def find_frequent_code_sets(
    events: DataFrame, min_reports: int = 5, min_support: float = 0.005
) -> DataFrame:
    """Find frequent itemsets of two or more codes reported with the same vehicle and timestamp, with support and lift."""
    events = checkpoint(events.select("vclid", "sent_at", "fault_code"))
    total_reports = max(events.select("vclid", "sent_at").distinct().count(), 1)
    min_count = max(min_reports, math.ceil(Fraction(str(min_support)) * total_reports))

    # Prune infrequent codes first to bound the basket size by the number of frequent codes.
    frequent_codes = LookupTable(
        events.groupBy("fault_code").count().filter(F.col("count") >= min_count),
        ["fault_code"],
    )
    baskets = (
        frequent_codes.attach(events)
        .groupBy("vclid", "sent_at")
        .agg(F.collect_list("fault_code").alias("items"))
    )
    baskets = checkpoint(baskets.filter("size(items) > 1"))
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(baskets.count(), min_count))
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(
        f"size(items) > 1 AND freq >= {min_count}"
    )

    codes = F.concat_ws(",", F.sort_array("items").cast("array<string>")).alias("codes")
    members = itemsets.select(codes, "freq", F.explode("items").alias("fault_code"))
    return (
        frequent_codes.attach(members)
        .groupBy("codes", "freq")
        .agg(
            F.count("*").alias("set_size"),
            F.product(F.col("count") / total_reports).alias("by_chance"),
        )
        .withColumn("support", F.col("freq") / total_reports)
        .selectExpr(
            "codes",
            "int(set_size) AS set_size",
            "freq AS reports",
            "support",
            "support / by_chance AS lift",
        )
    )
