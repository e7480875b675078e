"""Daily event counts per vehicle and type. Late-arriving events are counted on their local event date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.ingest.notifications import ARRIVAL_ORDER, UNKNOWN_SENDER

COUNTER_COLUMNS = ("flag", "vclid", "datetime", "type", "amount")


def sender_id() -> Column:
    return F.coalesce("vclid", F.lit(UNKNOWN_SENDER))


def counter_key() -> Column:
    """Build the counter key by concatenating sender, day and type without a separator."""
    return F.concat(sender_id(), "datetime", "type")


def count_notifications(notifications: DataFrame) -> DataFrame:
    """Aggregate valid notifications into counters, taking the emission standard from the earliest arrival."""
    return (
        notifications.groupBy("vclid", "datetime", "type")
        .agg(
            F.count("*").alias("amount"),
            F.min_by("gj", F.struct(*ARRIVAL_ORDER)).alias("gj"),
        )
        .withColumn("flag", counter_key())
        .select(*COUNTER_COLUMNS, "gj")
    )


def _with_event_counts(packets: DataFrame) -> DataFrame:
    return packets.selectExpr(
        "*", "status AS type", "IF(status = 'HB', 1, fault_count) AS events"
    ).filter("events > 0")


def count_packets(packets: DataFrame) -> DataFrame:
    """Aggregate parsed packets into counters, adding 1 per heartbeat and 1 per fault in a fault report.

    A null id and the literal id 'null' share a counter; the earliest packet determines its `vclid`.
    """
    return (
        _with_event_counts(packets)
        .groupBy(sender_id().alias("sender"), "datetime", "type")
        .agg(
            F.sum("events").alias("amount"),
            F.min_by(F.isnotnull("vclid"), "seq").alias("has_id"),
        )
        .withColumn("vclid", F.expr("IF(has_id, sender, NULL)"))
        .withColumn("flag", counter_key())
        .select(*COUNTER_COLUMNS)
    )


def explode_packet_increments(packets: DataFrame) -> DataFrame:
    """Return the increments that `count_packets` aggregates: one row per heartbeat and per reported fault."""
    codes = F.expr("IF(type = 'HB', array(int(NULL)), fault_codes)")
    exploded = F.posexplode(codes).alias("event_no", "fault_code")
    return _with_event_counts(packets).select(
        "seq", exploded, counter_key().alias("flag"), "vclid", "datetime", "type"
    )
