"""Fuel economy computed from meter readings ordered by GPS time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.analytics.tracks import MAX_PLAUSIBLE_KMH, TRIP_GAP
from roadtally.functions.clock import HOUR, LOCAL_ZONE, local_day, seconds_between
from roadtally.functions.geo import distance_km
from roadtally.operators.lineage import checkpoint
from roadtally.operators.lookup import LookupTable
from roadtally.operators.medians import median_by_key
from roadtally.operators.ordered import with_nearby
from roadtally.operators.picking import last_per_key

# Readings at or above this value only occur when a meter malfunctions.
METER_LIMIT = 10_000_000

# Columns that `fuel_legs` requires on the cleaned track.
LEG_DETAIL_COLUMNS = ("device_id", "fuel", "odometer", "alt")

QUANTILE_ACCURACY = 2_000

_MAX_LEG_KM = f"seconds / {HOUR / MAX_PLAUSIBLE_KMH}D"


def _build_legs(track: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
    reading_columns = ["ts", "odometer", "fuel", *extra_columns]
    valid_readings = track.filter(
        f"least(fuel, odometer) > 0 AND greatest(fuel, odometer) < {METER_LIMIT}"
    )
    messages = last_per_key(
        valid_readings.select("seq", "vclid", "device_id", *reading_columns),
        ["seq"],
        ["ts"],
    )
    return (
        with_nearby(messages, ["device_id"], "ts", TRIP_GAP, previous=reading_columns)
        .withColumn("seconds", seconds_between("prev_ts", "ts"))
        .selectExpr("*", "odometer - prev_odometer AS km", "fuel - prev_fuel AS litres")
        .filter(f"km >= 0 AND km <= {_MAX_LEG_KM} AND litres >= 0")
    )


def fuel_legs(track: DataFrame) -> DataFrame:
    """Compute time, distance, fuel and altitude deltas between each device's consecutive messages.

    Each message takes the timestamp of its last clean point, which reorders late arrivals and drops duplicates.
    Legs that span a trip gap, have a negative meter delta or imply an implausible speed are excluded.
    """
    legs = _build_legs(track, ["alt"])
    return legs.selectExpr(
        "device_id", "ts", "vclid", "seconds", "km", "litres", "alt - prev_alt AS climb"
    )


def compute_daily_economy(legs: DataFrame, tz: str = LOCAL_ZONE) -> DataFrame:
    """Compute distance, total fuel, idling fuel and litres per 100 km for each vehicle and local day."""
    return legs.groupBy("vclid", local_day("ts", tz).alias("datetime")).agg(
        F.expr("count(*) AS legs"),
        F.expr("sum(km) AS km"),
        F.expr("sum(litres) AS litres"),
        F.expr("sum(IF(km = 0, litres, 0)) AS standing_litres"),
        F.expr("try_divide(100 * sum(litres), sum(km)) AS per_100km"),
    )


def compute_vehicle_economy(legs: DataFrame) -> DataFrame:
    """Compute total distance, fuel and litres per 100 km for each vehicle that moved."""
    totals = legs.groupBy("vclid").agg(
        F.expr("sum(km) AS km"), F.expr("sum(litres) AS litres")
    )
    return totals.filter("km > 0").withColumn("per_100km", F.expr("100 * litres / km"))


def compute_economy_by_standard(legs: DataFrame, standards: DataFrame) -> DataFrame:
    """Compute fuel economy per emission standard, as a distance-weighted mean and as the median across vehicles."""
    vehicle_economy = checkpoint(
        compute_vehicle_economy(legs)
        .join(standards, "vclid", "left")
        .fillna({"gj": ""})
    )
    totals = vehicle_economy.groupBy("gj").agg(
        F.expr("count(*) AS vehicles"),
        F.expr("sum(km) AS km"),
        F.expr("sum(litres) AS litres"),
        F.expr("100 * sum(litres) / sum(km) AS per_100km"),
    )
    return totals.join(
        median_by_key(vehicle_economy, ["gj"], "per_100km", "median_per_100km"), "gj"
    )


def detect_fuel_outliers(
    legs: DataFrame, min_km: float = 0.5, min_legs: int = 20, mad_threshold: float = 6
) -> DataFrame:
    """Find legs whose fuel rate is more than `mad_threshold` median absolute deviations above the vehicle's median."""
    rates = checkpoint(
        legs.filter(F.col("km") >= min_km).selectExpr(
            "vclid", "ts", "litres / km * 100 AS per_100km"
        )
    )
    eligible_vehicles = (
        rates.groupBy("vclid").count().filter(F.col("count") >= min_legs)
    )
    median_lookup = LookupTable(
        median_by_key(rates, ["vclid"], "per_100km", "usual").join(
            eligible_vehicles, "vclid", "left_semi"
        ),
        ["vclid"],
    )
    vehicle_mad = median_by_key(
        median_lookup.attach(rates),
        ["vclid"],
        F.expr("abs(per_100km - usual)"),
        "spread",
    )
    baseline_lookup = LookupTable(
        median_lookup.rows.join(vehicle_mad.filter("spread > 0"), "vclid"), ["vclid"]
    )
    return baseline_lookup.attach(rates).filter(
        F.col("per_100km") > F.col("usual") + F.col("spread") * mad_threshold
    )


def audit_odometers(
    track: DataFrame, min_km: float = 10, tolerance: float = 0.1
) -> DataFrame:
    """Compare each device's odometer distance with the straight-line GPS distance over the same legs.

    A device is flagged `suspect` if the relative difference exceeds `tolerance` over at least `min_km`. The same
    error carries over to its fuel rates.
    """
    legs = _build_legs(track, ["lon", "lat"]).withColumn(
        "gps_km", distance_km("prev_lon", "prev_lat", "lon", "lat")
    )
    abs_diff_km = F.abs(F.col("odometer_km") - F.col("gps_km"))
    return (
        legs.filter(f"gps_km <= {_MAX_LEG_KM}")
        .groupBy("device_id", "vclid")
        .agg(
            F.expr("count(*) AS legs"),
            F.expr("sum(km) AS odometer_km"),
            F.expr("sum(gps_km) AS gps_km"),
        )
        .withColumn(
            "suspect",
            (F.greatest("odometer_km", "gps_km") >= min_km)
            & (abs_diff_km > F.col("gps_km") * tolerance),
        )
    )


def audit_fuel_rates(messages_with_rate: DataFrame) -> DataFrame:
    """Count each device's published fuel rates that are blank (by reason), negative or valid."""
    conditions = {
        "no_previous": "prev_fuel = 0 OR prev_odometer = 0",
        "no_distance": "odometer = prev_odometer",
        "went_back": "odometer < prev_odometer",
        "negative": "fuel < prev_fuel",
        "sound": "true",
    }
    finding = F.expr(
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
        )
        + " END"
    )
    counts = (F.expr(f"count_if(finding = '{name}') AS {name}") for name in conditions)
    classified = messages_with_rate.withColumn("finding", finding)
    return classified.groupBy("device_id").agg(F.expr("count(*) AS messages"), *counts)


def estimate_rate_quantiles(
    messages_with_rate: DataFrame, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Estimate the daily 5th, 50th and 95th percentiles of published fuel rates using mergeable sketches."""
    quantiles = F.percentile_approx(
        F.expr("double(real_time_fuel)"), [0.05, 0.5, 0.95], QUANTILE_ACCURACY
    )
    return (
        messages_with_rate.filter("real_time_fuel <> ''")
        .groupBy(local_day("received_at", tz).alias("received_day"))
        .agg(F.count("*").alias("rates"), quantiles.alias("q"))
        .selectExpr(
            "received_day", "rates", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
        )
    )
