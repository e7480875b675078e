"""Linear regression of fuel consumption on distance, duration, elevation gain and speed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import timestamp_literal
from roadtally.operators.least_squares import fit_least_squares
from roadtally.operators.lineage import checkpoint

# The terms model rolling resistance, engine running time, elevation gain and aerodynamic drag.
TERMS = {
    "km": "km",
    "hours": "seconds / 3600",
    "climb": "climb",
    "drag": "km * pow(km / (seconds / 3600) / 100, 2)",
}


def fit_fuel_model(legs: DataFrame, test_from: datetime) -> DataFrame:
    """Regress litres on `TERMS` for legs before `test_from`. Return one row per term, with the RMSE on held-out legs."""
    examples = legs.filter("climb IS NOT NULL").withColumn(
        "trains", F.col("ts") < timestamp_literal(test_from)
    )
    examples = checkpoint(
        examples.selectExpr(
            "trains", "litres", *(f"{sql} AS {term}" for term, sql in TERMS.items())
        )
    )
    coefficients = dict(
        zip(TERMS, fit_least_squares(examples.filter("trains"), list(TERMS), "litres"))
    )

    residual = F.col("litres") - sum(
        F.col(term) * coefficient for term, coefficient in coefficients.items()
    )
    metrics = examples.agg(
        F.expr("count_if(trains) AS train_legs"),
        F.expr("count_if(NOT trains) AS test_legs"),
        F.sqrt(F.avg(F.when(~F.col("trains"), residual * residual))).alias("test_rmse"),
    )
    coefficient_map = F.map_from_arrays(
        F.lit(list(coefficients)), F.lit(list(coefficients.values()))
    )
    return metrics.select(F.explode(coefficient_map).alias("term", "coefficient"), "*")
