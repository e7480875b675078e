"""Model training and scoring jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.analytics import fuel, tracks
from roadtally.functions.clock import LOCAL_ZONE, timestamp_literal, seconds_between
from roadtally.models import fault_risk, fuel_use, profiles, trip_time
from roadtally.operators.lineage import checkpoint
from roadtally.plans import inputs
from roadtally.sinks.runs import new_run
from roadtally.sources.tables import Tables


def fuel_model(
    spark: SparkSession, tables: Tables, *, test_from: datetime, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Model fuel consumption from distance, duration, elevation gain and speed, as a baseline for comparing vehicles."""
    return fuel_use.fit_fuel_model(inputs.legs(spark, tables, tz), test_from)


def fault_risk_model(
    spark: SparkSession,
    tables: Tables,
    *,
    first_day: str,
    last_day: str,
    output: str | None = None,
    tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Train on counters before `first_day`, save the model, and score next-day fault risk from then to `last_day`."""
    examples = checkpoint(
        fault_risk.build_examples(inputs.compute_current_counters(spark, tables, tz))
    )
    with new_run(spark, output) as run:
        model = run.write_table(
            "model", fault_risk.fit(examples.filter(F.col("datetime") < first_day))
        )
    predictions = fault_risk.score(
        model, examples.filter(F.col("datetime").between(first_day, last_day))
    )
    return predictions.select("vclid", "datetime", "label", "risk")


def driving_profiles(
    spark: SparkSession, tables: Tables, *, tz: str = LOCAL_ZONE
) -> DataFrame:
    """Cluster vehicles into four usage profiles by speed, stationary time and fuel economy."""
    track = checkpoint(
        inputs.read_track(spark, tables, tz, ["v", *fuel.LEG_DETAIL_COLUMNS])
    )
    return profiles.cluster_driving_profiles(track, fuel.fuel_legs(track))


def trip_time_model(
    spark: SparkSession,
    tables: Tables,
    *,
    test_from: datetime,
    output: str | None = None,
    tz: str = LOCAL_ZONE,
) -> DataFrame:
    """Train on trips of at least 1 km before `test_from`, save the model, and predict the duration of later ones."""
    examples = checkpoint(
        tracks.build_trips(inputs.read_track(spark, tables, tz)).filter("km >= 1")
    )
    with new_run(spark, output) as run:
        model = run.write_table(
            "model",
            trip_time.fit(
                examples.filter(F.col("end_ts") < timestamp_literal(test_from)), tz
            ),
        )
    predictions = trip_time.predict(
        model, examples.filter(F.col("start_ts") >= timestamp_literal(test_from)), tz
    )
    actual_seconds = seconds_between("start_ts", "end_ts").alias("seconds")
    return predictions.select("vclid", "start_ts", actual_seconds, "predicted_seconds")
