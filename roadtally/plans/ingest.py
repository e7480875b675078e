"""Jobs that parse the raw feeds into typed tables and quarantine invalid records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadtally.functions.clock import LOCAL_ZONE
from roadtally.ingest.notifications import EMISSION_STANDARDS, Standards, unpack
from roadtally.ingest.packets import (
    FAULT_CODE,
    HEARTBEAT_CODES_ABOVE,
    Decoder,
    decode_json,
)
from roadtally.ingest.telemetry import (
    MEASURES,
    METER_CHANNELS,
    STATUS_CHANNELS,
    parse_messages,
)
from roadtally.plans import inputs
from roadtally.sinks.runs import IS_ACCEPTED, OnError, new_run
from roadtally.sources.tables import Tables, read_feed


def telemetry_ingest(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    channels: Mapping[str, str] | None = None,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Write telemetry as typed messages with cleaned readings and return all messages with any rejection reason."""
    with new_run(spark, output, on_error) as run:
        feed = run.counting("input_messages", read_feed(spark, tables, "telemetry"))
        ingested_df = run.triage(
            "messages", parse_messages(feed, channels).drop("positions", "altitudes")
        )
    return ingested_df.select(
        "seq", "error", "device_id", "vclid", *METER_CHANNELS, *STATUS_CHANNELS
    )


def track_points(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Write one typed row per GPS point, with its altitude and rounded measures."""
    columns = ["seq", "point_no", "vclid", "gpstime", "ts", *MEASURES, *STATUS_CHANNELS]
    with new_run(spark, output) as run:
        return run.write_table(
            "points", inputs.read_points(spark, tables, tz, list(MEASURES))
        ).select(*columns)


def unpack_bundles(
    spark: SparkSession,
    tables: Tables,
    *,
    feeds: Sequence[str] = inputs.BUNDLE_FEEDS,
    output: str | None = None,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Write the non-blank lines of all readable bundles."""
    with new_run(spark, output, on_error) as run:
        ingested_df = run.triage(
            "lines", unpack(inputs.read_bundles(spark, tables, feeds))
        )
    return ingested_df.filter(IS_ACCEPTED).select("feed", "seq", "line_no", "line")


def notification_ingest(
    spark: SparkSession,
    tables: Tables,
    *,
    feeds: Sequence[str] = inputs.BUNDLE_FEEDS,
    output: str | None = None,
    tz: str = LOCAL_ZONE,
    standards: Standards = EMISSION_STANDARDS,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Write notifications with type, local date and emission standard, and return all lines, including rejects."""
    with new_run(spark, output, on_error) as run:
        ingested_df = inputs.ingest_notifications(
            run, inputs.read_bundles(spark, tables, feeds), tz, standards
        )
    lines = ingested_df.filter("line_no IS NOT NULL")
    return lines.select(
        "feed",
        "seq",
        "line_no",
        "error",
        "vclid",
        "type",
        "occurred_at",
        "datetime",
        "gj",
    )


def packet_ingest(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    tz: str = LOCAL_ZONE,
    decoder: Decoder = decode_json,
    fault_code: int = FAULT_CODE,
    heartbeats_above: int = HEARTBEAT_CODES_ABOVE,
    on_error: OnError = "quarantine",
) -> DataFrame:
    """Write heartbeat and fault packets as typed rows and return every packet with its status."""
    with new_run(spark, output, on_error) as run:
        feed = read_feed(spark, tables, "packets")
        ingested_df = inputs.ingest_packets(
            run, feed, tz, decoder, fault_code, heartbeats_above
        )
    return ingested_df.select(
        "seq", "status", "vclid", "code", "sent_at", "datetime", "fault_count"
    )
