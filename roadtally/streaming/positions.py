"""Streaming jobs for the position feed and fuel rates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadtally.functions.clock import LOCAL_ZONE, MINUTE
from roadtally.ingest.telemetry import parse_messages
from roadtally.operators.folding import MergeRule
from roadtally.operators.slices import compute_range_boundaries
from roadtally.positions.fuel_rate import last_readings, with_fuel_rate
from roadtally.positions.records import judge_points, points_of, with_record
from roadtally.session import run_concurrently
from roadtally.sinks import LoadId
from roadtally.sinks.batch_log import BatchLog
from roadtally.sinks.runs import OnError
from roadtally.sinks.stored_table import StoredTable
from roadtally.sources.tables import Tables
from roadtally.streaming.lookups import StaticLookups, RefreshingLookups
from roadtally.streaming.runner import Forwarder, Quarantine, observe_input, start

REFRESH_SECONDS = 30 * MINUTE

_RATE_SCHEMA = "seq bigint, device_id string, prev_fuel double, prev_odometer double, real_time_fuel string"
_POINT_SCHEMA = """
    seq bigint, point_no int, received_at timestamp, imei string, plate string, date string, lon double, lat double,
    alt double, ang double, v double, gpstime string, gate_state string, engine string, acc string,
    real_time_fuel string, value string, error string, payload string
"""


def open_rate_log(spark: SparkSession, output: str) -> BatchLog:
    """Open the log of fuel rates written by `start_fuel_rates`."""
    return BatchLog(spark, f"{output}/rates", _RATE_SCHEMA)


def open_point_log(spark: SparkSession, output: str) -> BatchLog:
    """Open the typed log of points processed by `start_position_feed`. Rows with a null `error` were published."""
    return BatchLog(spark, f"{output}/points", _POINT_SCHEMA)


def _open_readings_table(spark: SparkSession, output: str) -> StoredTable:
    """Open the table of each device's latest fuel and odometer readings, which never expire.

    A table is used because Spark's keyed state would route all of a high-volume device's messages to one
    Python task. It is updated last in each batch, so a replayed batch starts from the same readings.
    """
    schema = "device_id string, fuel double, odometer double"
    return StoredTable(
        spark,
        f"{output}/last_readings",
        schema,
        fold=MergeRule(["device_id"]),
        sort_by="device_id",
    )


def _compute_fuel_rates(valid_df: DataFrame, readings_table: StoredTable) -> DataFrame:
    boundaries, prev_readings_df = run_concurrently(
        valid_df.sparkSession,
        lambda: compute_range_boundaries(valid_df, "seq"),
        lambda: readings_table.matching(valid_df, ["device_id"]),
    )
    return with_fuel_rate(valid_df, boundaries, prev_readings_df)


def start_fuel_rates(
    telemetry: DataFrame,
    output: str,
    checkpoint: str,
    *,
    on_error: OnError = "quarantine",
    interval: str | None = None,
) -> StreamingQuery:
    """Append each valid message's fuel consumption per 100 km to `<output>/rates`."""
    spark = telemetry.sparkSession
    readings_table = _open_readings_table(spark, output)
    quarantine = Quarantine(spark, output, on_error)
    rate_log = open_rate_log(spark, output)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        quarantine.take(batch_df, load_id, "telemetry")
        valid_df = batch_df.filter("error IS NULL")
        rate_log.append(_compute_fuel_rates(valid_df, readings_table), load_id)
        readings_table.append(last_readings(valid_df), load_id)

    columns = ["seq", "error", "payload", "device_id", "fuel", "odometer"]
    return start(
        parse_messages(observe_input(telemetry)).select(*columns),
        process_batch,
        checkpoint,
        interval,
    )


def start_position_feed(
    telemetry: DataFrame,
    tables: Tables,
    output: str,
    checkpoint: str,
    *,
    app: str,
    refresh_seconds: int = REFRESH_SECONDS,
    channels: Mapping[str, str] | None = None,
    tz: str = LOCAL_ZONE,
    on_error: OnError = "quarantine",
    forward: Forwarder | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish one application's position records as JSON lines under `<output>/records`.

    `tables` provides the vehicle and subscription lookups, which are reloaded every `refresh_seconds` (0 loads them
    only at startup). Reloads can change the record fields without a restart. Published records are never updated.
    """
    spark = telemetry.sparkSession
    readings_table = _open_readings_table(spark, output)
    quarantine = Quarantine(spark, output, on_error)
    point_log = open_point_log(spark, output)
    record_log = BatchLog(spark, f"{output}/records", "value string", "text")
    if refresh_seconds:
        lookups = RefreshingLookups(spark, tables, app, refresh_seconds)
    else:
        lookups = StaticLookups(spark, tables, app)

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if readings_table.holds(load_id):
            return
        with_vehicle, layouts, layout_no = lookups.for_batch(batch_df)
        valid_df = batch_df.filter("error IS NULL")
        enriched_df = with_vehicle(
            _compute_fuel_rates(valid_df, readings_table)
        ).withColumn("layout_no", layout_no)
        points_df = point_log.append(
            with_record(
                judge_points(points_of(enriched_df, layouts, tz), layouts), layouts
            ),
            load_id,
        )
        quarantine.take(
            batch_df.unionByName(points_df, allowMissingColumns=True),
            load_id,
            "telemetry",
            "point_no",
        )
        published_df = record_log.append(points_df.filter("error IS NULL"), load_id)
        if forward:
            forward(published_df)
        readings_table.append(last_readings(valid_df), load_id)

    return start(
        parse_messages(observe_input(telemetry), channels),
        process_batch,
        checkpoint,
        interval,
    )
