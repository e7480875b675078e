"""Predict next-day vehicle faults with logistic regression on recent counters."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.analytics.faults import aggregate_vehicle_days

FEATURES = (
    "faulty_today",
    "faults_today",
    "faulty_yesterday",
    "faulty_days_in_week",
    "fault_habit",
    "activity",
)

# Round weights to mask floating-point differences caused by summation order across tasks.
_DECIMAL_PLACES = 5


def build_examples(counters: DataFrame) -> DataFrame:
    """Build one example per vehicle and day. `label` flags a next-day fault; the features use no future data."""

    def rolling_agg(start_offset: int, end_offset: int, agg_sql: str) -> Column:
        window = (
            Window.partitionBy("vclid")
            .orderBy("day_no")
            .rangeBetween(start_offset, end_offset)
        )
        return F.expr(agg_sql).over(window)

    faulty_days_sql = "count(nullif(is_faulty, false))"
    features = (
        F.expr("double(is_faulty)"),
        F.expr("log1p(greatest(faults, 0))"),
        rolling_agg(-1, -1, faulty_days_sql).cast("double"),
        rolling_agg(-6, 0, faulty_days_sql).cast("double"),
        (rolling_agg(-27, 0, faulty_days_sql) + 1)
        / (rolling_agg(-27, 0, "count(*)") + 5),
        F.expr("log1p(greatest(heartbeats, 0))"),
    )
    label = rolling_agg(1, 1, faulty_days_sql).cast("int").alias("label")
    feature_cols = (
        feature.alias(name) for name, feature in zip(FEATURES, features, strict=True)
    )
    return aggregate_vehicle_days(counters).select(
        "vclid", "datetime", label, *feature_cols
    )


def fit(train_df: DataFrame) -> DataFrame:
    """Fit the model and return its weights. Falls back to the smoothed fault rate if either class is missing."""
    total_count, positive_count = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    weights = {
        "intercept": math.log((positive_count + 1) / (total_count - positive_count + 1))
    }
    if 0 < positive_count < total_count:
        vectors = train_df.select(
            "label", array_to_vector(F.array(*FEATURES)).alias("features")
        )
        lr_model = LogisticRegression(regParam=1e-3).fit(vectors)
        weights = {
            "intercept": lr_model.intercept,
            **dict(zip(FEATURES, lr_model.coefficients.tolist())),
        }
    weight_map = F.map_from_arrays(
        F.lit(list(weights)),
        F.lit([round(weight, _DECIMAL_PLACES) for weight in weights.values()]),
    )
    return train_df.sparkSession.tvf.explode(weight_map).toDF("term", "weight")


def score(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add `risk`, the probability of a next-day fault, to rows from `build_examples`."""
    weights = dict(model.select("term", "weight").collect())
    log_odds = sum(
        (F.col(term) * weights[term] for term in FEATURES if term in weights),
        F.lit(weights["intercept"]),
    )
    return examples.withColumn("risk", 1 / (1 + F.exp(-log_odds)))
