"""Fleet-wide reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import fleet, fuel, tracks
from roadtally.counters.daily import count_notifications
from roadtally.functions.clock import LOCAL_ZONE, default_to_now
from roadtally.operators.lineage import checkpoint
from roadtally.plans import inputs
from roadtally.positions import vehicles
from roadtally.sinks.runs import new_run
from roadtally.sources.tables import Tables, read_table


def vehicle_day_summary(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    tz: str = LOCAL_ZONE
) -> DataFrame:
    """Write a fact table of trips, distance, fuel, heartbeats and faults per vehicle and day."""
    track = checkpoint(
        inputs.read_track(
            spark, tables, tz, [*inputs.MOTION_COLUMNS, *fuel.LEG_DETAIL_COLUMNS]
        )
    )
    daily_economy = fuel.compute_daily_economy(fuel.fuel_legs(track), tz)
    counters = count_notifications(inputs.read_notifications(spark, tables, tz))
    daily_summary = fleet.summarize_vehicle_days(
        tracks.build_trips(track), daily_economy, counters, tz
    )
    facts = vehicles.with_vehicle(
        daily_summary, read_table(spark, tables, "vehicles")
    ).select(
        "vclid",
        "datetime",
        "plate",
        "trips",
        "trip_seconds",
        "km",
        "litres",
        "heartbeats",
        "faults",
    )
    with new_run(spark, output) as run:
        return run.write_table("vehicle_days", facts)


def vehicle_history(spark: SparkSession, tables: Tables) -> DataFrame:
    """Return each vehicle's plate and terminal history as validity intervals (SCD Type 2)."""
    return vehicles.vehicle_history(read_table(spark, tables, "vehicles"))


def vehicle_identity_groups(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find the connected components of vehicle IDs linked by a shared plate or terminal."""
    return fleet.find_identity_groups(read_table(spark, tables, "vehicles"))


def register_conflicts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Find overlapping assignments of a plate or terminal to different vehicles, which cause misattributed records."""
    return fleet.find_register_conflicts(vehicle_history(spark, tables))


def fleet_coverage(
    spark: SparkSession, tables: Tables, *, as_of: datetime | None = None
) -> DataFrame:
    """Reconcile the vehicle register with all feeds to find unregistered senders and non-reporting vehicles."""
    feed_dfs = (
        inputs.read_messages(spark, tables),
        inputs.read_notifications(spark, tables),
        inputs.read_packets(spark, tables),
    )
    return fleet.classify_vehicle_coverage(
        read_table(spark, tables, "vehicles"), *feed_dfs, default_to_now(as_of)
    )


def standard_changes(spark: SparkSession, tables: Tables) -> DataFrame:
    """Detect changes in each vehicle's reported emission standard, which the daily counters do not capture."""
    return fleet.detect_standard_changes(inputs.read_notifications(spark, tables))


def counter_rollup(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate heartbeats, faults and reporting vehicles by day and emission standard, with subtotals."""
    return fleet.roll_up_counters(inputs.compute_current_counters(spark, tables, tz))


def heartbeat_gaps(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Find heartbeat gaps longer than twelve hours and report whether the vehicle was moving during each."""
    return fleet.find_heartbeat_gaps(
        inputs.read_packets(spark, tables), inputs.read_track(spark, tables, tz, ["v"])
    )


def active_vehicles_approx(
    spark: SparkSession,
    tables: Tables,
    *,
    output: str | None = None,
    tz: str = LOCAL_ZONE
) -> DataFrame:
    """Write daily cardinality sketches of reporting vehicles and use them to estimate daily and weekly counts."""
    with new_run(spark, output) as run:
        sketches = run.write_table(
            "sketches",
            fleet.build_daily_vehicle_sketches(
                inputs.read_notifications(spark, tables, tz)
            ),
        )
    return fleet.estimate_active_vehicles(sketches)
