"""Jobs over the full feed archive: signal extraction and vehicle data erasure."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.analytics import signals
from roadtally.analytics.erasure import OWNER_RESOLVERS, VehicleEraser
from roadtally.functions.clock import LOCAL_ZONE
from roadtally.ingest.packets import HEARTBEAT_CODES_ABOVE
from roadtally.positions.vehicles import current_vehicles
from roadtally.sinks.runs import new_run
from roadtally.sources.tables import FEED_SCHEMAS, Tables, read_feed, read_table

# Channels for engine speed, coolant temperature and battery voltage, and the status packet codes.
TELEMETRY_SIGNALS = {"rpm": "XQ_0007_00_31@int", "coolant": "XQ_0007_00_44@double"}
PACKET_SIGNALS = {"battery": "XQ_0007_00_52@double"}
STATUS_CODES = (17, 19)


def signal_history(
    spark: SparkSession,
    tables: Tables,
    *,
    telemetry_signals: Mapping[str, str] = TELEMETRY_SIGNALS,
    packet_signals: Mapping[str, str] = PACKET_SIGNALS,
    packet_codes: Sequence[int] = STATUS_CODES,
    packet_codes_above: int = HEARTBEAT_CODES_ABOVE,
    output: str | None = None,
    tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Write the given channels of both feeds to the `readings` time series and return a daily summary per vehicle.

    Missing or unparseable values are skipped, never treated as 0.
    """
    telemetry_readings = signals.extract_telemetry_readings(
        read_feed(spark, tables, "telemetry"), telemetry_signals, tz
    )
    packets = read_feed(spark, tables, "packets")
    readings = telemetry_readings.union(
        signals.extract_packet_readings(
            packets, packet_signals, packet_codes, packet_codes_above
        )
    )
    with new_run(spark, output) as run:
        return signals.summarize_daily_readings(
            run.write_table("readings", signals.deduplicate_readings(readings)), tz
        )


def vehicle_erasure(
    spark: SparkSession,
    tables: Tables,
    *,
    vehicle_ids: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write copies of the feeds and counters without the selected vehicles and return an erasure certificate.

    `vehicle_ids` is the path to a Parquet table with a `vclid` column. If omitted, vehicles with no terminal are erased.
    """
    if vehicle_ids:
        vehicles_to_erase = spark.read.parquet(vehicle_ids)
    else:
        vehicles_to_erase = current_vehicles(
            read_table(spark, tables, "vehicles")
        ).filter("imei IS NULL OR imei = ''")
    return erase_vehicles(vehicles_to_erase, tables, output=output)


def erase_vehicles(
    vehicles: DataFrame, tables: Tables, *, output: str | None = None
) -> DataFrame:
    """Write each feed and counter table to `<name>.parquet` without the given vehicles, and verify that none remain.

    Returns a certificate with one row per vehicle and `source`, counting the rows or lines `erased` and the bundles
    `repacked` without them. The input tables are not modified.
    """
    spark = vehicles.sparkSession
    eraser = VehicleEraser(vehicles)
    removed_dfs = []
    with new_run(spark, output) as run:
        for name in OWNER_RESOLVERS:
            reader = read_feed if name in FEED_SCHEMAS else read_table
            erasure = eraser.erase(name, reader(spark, tables, name))
            if residual_row := eraser.traces_in(
                name, run.write_table(f"{name}.parquet", erasure.cleaned)
            ).first():
                raise RuntimeError(
                    f"the cleaned {name} still holds vehicle {residual_row.owner!r}"
                )
            removed_dfs.append(erasure.removed.withColumn("source", F.lit(name)))
        count_exprs = F.count("*").alias("erased"), F.count_distinct(
            "repacked_seq"
        ).alias("repacked")
        erasure_counts = (
            reduce(DataFrame.union, removed_dfs)
            .groupBy("vclid", "source")
            .agg(*count_exprs)
        )
        vehicle_source_pairs = eraser.vehicles.withColumn(
            "source", F.explode(F.lit(list(OWNER_RESOLVERS)))
        )
        return run.write_table(
            "certificate",
            vehicle_source_pairs.join(
                erasure_counts, ["vclid", "source"], "left"
            ).fillna(0),
        )
