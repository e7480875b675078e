"""Usage profiles: vehicles clustered by speed, stationary time and fuel economy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.analytics.fuel import compute_vehicle_economy
from roadtally.analytics.tracks import STATIONARY_THRESHOLD_KMH
from roadtally.operators.kmeans import with_cluster
from roadtally.operators.lineage import checkpoint

FEATURES = ("mean_v", "standing_share", "per_100km")


def cluster_driving_profiles(
    track: DataFrame,
    legs: DataFrame,
    num_profiles: int = 4,
    min_moving_points: int = 20,
) -> DataFrame:
    """Return each vehicle's features and `profile` cluster. Features are standardised to weight them equally."""
    speed_stats = (
        track.selectExpr(
            "vclid", f"IF(v >= {STATIONARY_THRESHOLD_KMH}, v, NULL) AS moving_v"
        )
        .groupBy("vclid")
        .agg(
            F.expr("avg(moving_v) AS mean_v"),
            F.expr("count(moving_v) AS moving"),
            F.expr("count(*) AS points"),
        )
        .filter(F.col("moving") >= min_moving_points)
        .withColumn("standing_share", F.expr("(points - moving) / points"))
    )
    vehicles = checkpoint(
        speed_stats.join(compute_vehicle_economy(legs), "vclid").select(
            "vclid", *FEATURES
        )
    )
    feature_stats = vehicles.selectExpr(
        *(
            f"(avg({name}), IF(min({name}) < max({name}), stddev_pop({name}), 0))"
            for name in FEATURES
        )
    ).first()
    z_scores = {
        f"z_{name}": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    }
    return with_cluster(
        vehicles.withColumns(z_scores), list(z_scores), num_profiles, "profile"
    ).drop(*z_scores)
