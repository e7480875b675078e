"""Reports on fault codes."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import faults
from roadtally.analytics.fleet import get_vehicle_standards
from roadtally.counters.daily import count_packets
from roadtally.functions.clock import LOCAL_ZONE
from roadtally.plans import inputs
from roadtally.positions.vehicles import with_vehicle
from roadtally.sinks.runs import new_run
from roadtally.sources.tables import Tables, read_table


def _read_fault_events(
    spark: SparkSession, tables: Tables, tz: str = LOCAL_ZONE
) -> DataFrame:
    return faults.fault_events(inputs.read_packets(spark, tables, tz))


def fault_events(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    tz: str = LOCAL_ZONE
) -> DataFrame:
    """Write the fault log, deduplicated by vehicle, timestamp and code, excluding events with clock errors."""
    with new_run(spark, output) as run:
        return run.write_table("fault_log", _read_fault_events(spark, tables, tz))


def top_fault_vehicles(
    spark: SparkSession, tables: Tables, *, places: int = 10, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Return the vehicles with the most faults per day, for maintenance planning."""
    top_vehicles = faults.rank_vehicles_by_faults(
        count_packets(inputs.read_packets(spark, tables, tz)), places
    )
    enriched_df = with_vehicle(top_vehicles, read_table(spark, tables, "vehicles"))
    return enriched_df.select("datetime", "place", "vclid", "plate", "amount", "share")


def fault_codes_by_standard(spark: SparkSession, tables: Tables) -> DataFrame:
    """Compute the prevalence of each fault code by emission standard."""
    return faults.count_codes_by_standard(
        _read_fault_events(spark, tables),
        get_vehicle_standards(inputs.read_notifications(spark, tables)),
    )


def fault_episodes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Sessionize fault reports by vehicle and code into episodes that end after a day without a report."""
    return faults.sessionize_faults(_read_fault_events(spark, tables))


def fault_spikes(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Detect days on which a vehicle's fault count spiked relative to its previous week."""
    return faults.detect_fault_spikes(
        inputs.compute_current_counters(spark, tables, tz)
    )


def fault_locations(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Enrich each fault with the vehicle's last known position and speed."""
    return faults.locate_faults(
        _read_fault_events(spark, tables), inputs.read_track(spark, tables, tz)
    )


def fault_code_sets(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find sets of fault codes that frequently co-occur, which may indicate a common root cause."""
    return faults.find_frequent_code_sets(_read_fault_events(spark, tables))
