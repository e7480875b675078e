"""Reprocess notifications quarantined for invalid timestamps and count each one exactly once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.counters.daily import count_notifications, counter_key
from roadtally.counters.table import CounterTable
from roadtally.functions.clock import LOCAL_ZONE, parse_time
from roadtally.ingest.notifications import (
    EMISSION_STANDARDS,
    Standards,
    with_fields,
    with_notification_columns,
)
from roadtally.operators.lineage import evaluate_once
from roadtally.sinks import LoadId
from roadtally.sinks.stored_table import StoredTable

LINE_KEYS = ["feed", "seq", "line_no"]
_LEDGER_SCHEMA = """
    feed string, seq bigint, feed_no int, line_no int, vclid string, datetime string, type string, gj string,
    entry_no int
"""


def reparse_quarantined(
    quarantined: DataFrame,
    time_patterns: Sequence[str],
    standards: Standards = EMISSION_STANDARDS,
    tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Reparse `bad_time` lines with the first matching pattern, recording its 1-based index in `pattern_no`.

    All other rows, including lines that match no pattern, keep their `error` and `payload`.
    """
    lines = quarantined.selectExpr(
        *LINE_KEYS,
        "feed_no",
        "payload",
        "IF(error = 'bad_time', payload, NULL) AS line",
        "nullif(error, 'bad_time') AS error",
    )
    timestamps = F.array(
        *(
            parse_time("fields.Occurrence_Date_Time", pattern, tz)
            for pattern in time_patterns
        )
    )
    parsed = evaluate_once(
        with_fields(lines), readings=timestamps.cast("array<timestamp>")
    ).selectExpr(
        "* EXCEPT (readings)",
        "get(array_compact(readings), 0) AS occurred_at",
        "int(array_position(readings, occurred_at)) AS pattern_no",
    )
    return (
        with_notification_columns(parsed, tz, standards)
        .withColumn("flag", counter_key())
        .drop("line")
    )


def merge_recovered_counts(recovered: DataFrame, counters: CounterTable) -> None:
    """Merge recovered lines into the counters, skipping lines already recovered with any pattern.

    Lines are first appended to a write-ahead ledger stored with the counters. If a run fails, the next run
    applies its pending entries.
    """
    ledger = StoredTable(
        counters.spark, counters.folder / "recovered", _LEDGER_SCHEMA, F.col("entry_no")
    )
    new_lines = recovered.join(ledger.read(), LINE_KEYS, "left_anti").withColumn(
        "entry_no", F.lit(ledger.version)
    )
    ledger.append(new_lines, LoadId("recovery", ledger.version))
    for entry_no in sorted(map(int, ledger.parts)):
        if not counters.holds(load_id := LoadId("recovery", entry_no)):
            counters.add(count_notifications(ledger.read([str(entry_no)])), load_id)
