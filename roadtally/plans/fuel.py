"""Reports on fuel consumption."""

from pyspark.sql import DataFrame, SparkSession

from roadtally.analytics import fuel
from roadtally.analytics.fleet import get_vehicle_standards
from roadtally.functions.clock import LOCAL_ZONE
from roadtally.plans import inputs
from roadtally.positions.vehicles import with_vehicle
from roadtally.sources.tables import Tables, read_table


def fuel_legs(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Compute distance and fuel deltas in GPS time order, handling late arrivals, duplicates and meter errors."""
    return inputs.legs(spark, tables, tz)


def daily_fuel_economy(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Compute distance, total and idle fuel consumption, and litres per 100 km for each vehicle and day."""
    daily_economy = with_vehicle(
        fuel.compute_daily_economy(inputs.legs(spark, tables, tz), tz),
        read_table(spark, tables, "vehicles"),
    )
    return daily_economy.select(
        "vclid",
        "datetime",
        "plate",
        "legs",
        "km",
        "litres",
        "standing_litres",
        "per_100km",
    )


def fuel_by_standard(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Compare fuel economy across the emission standards reported in vehicle notifications."""
    standards = get_vehicle_standards(inputs.read_notifications(spark, tables))
    return fuel.compute_economy_by_standard(inputs.legs(spark, tables, tz), standards)


def fuel_outliers(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Detect segments where a vehicle's fuel consumption was far above its own baseline."""
    return fuel.detect_fuel_outliers(inputs.legs(spark, tables, tz))


def odometer_audit(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Compare each device's odometer with GPS distance to detect miscalibration or tampering."""
    return fuel.audit_odometers(
        inputs.read_track(
            spark, tables, tz, ["device_id", "fuel", "odometer", "lon", "lat"]
        )
    )


def fuel_rate_audit(spark: SparkSession, tables: Tables) -> DataFrame:
    """Report the causes of blank or negative published fuel rates for each device."""
    return fuel.audit_fuel_rates(inputs.read_messages_with_fuel_rate(spark, tables))


def fuel_rate_quantiles(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Compute approximate daily quantiles of the published fuel rates."""
    return fuel.estimate_rate_quantiles(
        inputs.read_messages_with_fuel_rate(spark, tables), tz
    )
