"""Check whether each heartbeat packet was also delivered on time as a notification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import MICROS_PER_SECOND, millis_between
from roadtally.operators.ordered import with_running
from roadtally.operators.slices import slice_by_range


def match_heartbeats(
    packets: DataFrame, notifications: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Add each packet's match count (`matches`) and the delay of its earliest match (`delay_ms`).

    Both inputs have `vclid`, `sent_at` and `received_at`. Packets also have `seq`, and notifications have `count`,
    the number of copies each row represents. A match is a notification with the same vehicle and `sent_at`,
    received at most `tolerance_seconds` before or after the packet.

    A join would produce the Cartesian product of duplicate packets and notifications. Instead, each packet takes
    the difference of a running notification count, ordered latest to earliest, between its two window bounds.
    """
    keys = ["vclid", "sent_at"]
    order_by = ["age", "side", "seq"]
    timeline = notifications.selectExpr(
        *keys,
        "-unix_micros(received_at) AS age",
        "0 AS side",
        "count",
        "received_at AS notified_at",
    ).unionByName(
        packets.selectExpr(
            *keys, "seq", "received_at", "explode(array(-1, 1)) AS side"
        ).withColumn(
            "age",
            F.expr(
                f"side * {tolerance_seconds * MICROS_PER_SECOND}L - unix_micros(received_at)"
            ),
        ),
        allowMissingColumns=True,
    )
    measures = {"count": (F.sum, "count"), "notified_at": (F.min, "notified_at")}
    return (
        with_running(slice_by_range(timeline, keys, order_by), keys, order_by, measures)
        .filter("side <> 0")
        .groupBy("seq", *keys, "received_at")
        .agg(
            F.expr("coalesce(sum(side * count), 0) AS matches"),
            F.expr("min(notified_at) AS notified_at"),
        )
        .withColumn(
            "delay_ms",
            F.when(F.col("matches") > 0, millis_between("received_at", "notified_at")),
        )
        .drop("notified_at")
    )
