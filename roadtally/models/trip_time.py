"""Predict trip duration from origin, destination, departure time and vehicle.

Log duration is modelled as linear in log straight-line distance, plus additive effects for the vehicle,
the departure hour and the origin-destination zone pair. Effects estimated from few trips are shrunk
towards 0, and unseen levels have an effect of 0.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.analytics.network import ROUTE_KEYS, with_route
from roadtally.functions.clock import LOCAL_ZONE, seconds_between, to_local_timestamp
from roadtally.functions.geo import distance_km
from roadtally.operators.lineage import checkpoint
from roadtally.operators.lookup import LookupTable

# Effects in fitting order, each with its shrinkage constant: the trip count at which the estimate is halved.
EFFECTS = {"vclid": 1, "hour": 20, "route": 10}

# Round weights to mask floating-point differences caused by summation order across tasks.
_DECIMAL_PLACES = 6


def _with_features(trips: DataFrame, tz: str) -> DataFrame:
    return with_route(trips).withColumns(
        {
            "log_km": F.log1p(
                distance_km("start_lon", "start_lat", "end_lon", "end_lat")
            ),
            "hour": F.hour(to_local_timestamp("start_ts", tz)).cast("string"),
            "route": F.concat_ws(">", *ROUTE_KEYS),
        }
    )


def _get_linear_coefficients(model: DataFrame) -> dict[str, float | None]:
    return dict(model.filter("level IS NULL").select("term", "weight").collect())


def fit(trips: DataFrame, tz: str = LOCAL_ZONE) -> DataFrame:
    """Fit the model and return rows of `term`, `level` and `weight`. The slope and intercept have a null level."""
    examples = _with_features(trips, tz).select(
        "log_km", *EFFECTS, F.log(seconds_between("start_ts", "end_ts")).alias("y")
    )
    examples = checkpoint(examples)
    linear_fit = examples.selectExpr(
        "coalesce(regr_slope(y, log_km), 0) AS slope", "avg(y) AS y", "avg(log_km) AS x"
    )
    linear_fit = linear_fit.selectExpr(
        "stack(2, 'slope', slope, 'intercept', y - slope * x) AS (term, weight)"
    )
    model_parts = [
        checkpoint(
            linear_fit.selectExpr(
                "term",
                "string(NULL) AS level",
                f"round(weight, {_DECIMAL_PLACES}) AS weight",
            )
        )
    ]

    weights = _get_linear_coefficients(model_parts[0])
    residuals = examples.withColumn(
        "y",
        F.col("y") - F.col("log_km") * weights["slope"] - F.lit(weights["intercept"]),
    )
    for term, shrinkage in EFFECTS.items():
        shrunk_mean = F.expr(
            f"round(sum(y) / (count(*) + {shrinkage}), {_DECIMAL_PLACES}) AS weight"
        )
        effect_lookup = LookupTable(residuals.groupBy(term).agg(shrunk_mean), [term])
        residuals = (
            effect_lookup.attach(residuals)
            .withColumn("y", F.expr("y - weight"))
            .drop("weight")
        )
        model_parts.append(
            effect_lookup.rows.selectExpr(
                f"'{term}' AS term", f"{term} AS level", "weight"
            )
        )
    return reduce(DataFrame.unionByName, model_parts)


def predict(model: DataFrame, trips: DataFrame, tz: str = LOCAL_ZONE) -> DataFrame:
    """Add `predicted_seconds` to planned trips; null if the training set was empty."""
    weights = _get_linear_coefficients(model)
    predictions = _with_features(trips, tz).withColumn(
        "y", F.col("log_km") * weights["slope"] + F.lit(weights["intercept"])
    )
    for term in EFFECTS:
        effect_lookup = LookupTable(
            model.filter(F.col("term") == term).selectExpr(
                f"level AS {term}", "weight"
            ),
            [term],
        )
        predictions = (
            effect_lookup.attach(predictions, "left")
            .withColumn("y", F.expr("y + coalesce(weight, 0)"))
            .drop("weight")
        )
    clamped_seconds = F.expr("IF(y IS NULL, NULL, least(greatest(exp(y), 1), 1e9))")
    return predictions.select(
        *trips.columns, clamped_seconds.alias("predicted_seconds")
    )
