"""Convoy detection: find pairs of trucks that drive together."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions.clock import LOCAL_ZONE, local_day
from roadtally.functions.geo import EARTH_RADIUS_KM, distance_km
from roadtally.operators.lineage import checkpoint
from roadtally.operators.lookup import LookupTable

CUBE_SIDE_IN_RADII = 2.5
TRUCKS_PER_BLOCK = 256

_PAIR_DAY_KEYS = ["vclid_a", "vclid_b", "datetime"]


def detect_convoys(
    samples: DataFrame,
    tz: str = LOCAL_ZONE,
    radius_m: float = 200,
    min_minutes: int = 10,
    min_kmh: float = 10,
) -> DataFrame:
    """Find truck pairs moving within `radius_m` of each other in at least `min_minutes` minute samples per local day.

    Only trucks in the same spatial grid cube in the same minute are compared. Candidate generation also skips
    each truck's `min_minutes - 1` highest-density minutes of the day, since any qualifying pair must also match
    in another minute. The skipped minutes are then checked against the candidate pairs only. This avoids
    generating pairs for brief congestion without missing any convoy.
    """
    radius_km = radius_m / 1000
    moving = samples.filter(F.col("v") >= min_kmh).select(
        "vclid", "minute_ts", "lon", "lat"
    )
    moving = checkpoint(_with_cubes(moving, radius_km))
    right = moving.selectExpr(
        "vclid AS vclid_b", "minute_ts", "lon AS lon_b", "lat AS lat_b", "reach"
    )
    right_by_cube = right.withColumn("cube", F.explode("reach")).drop("reach")
    cube_keys = ["minute_ts", "cube"]
    density_lookup = LookupTable(
        right_by_cube.groupBy(*cube_keys)
        .agg(F.count("*").alias("crowd"))
        .filter("crowd > 1"),
        cube_keys,
    )

    density_window = Window.partitionBy("vclid_a", "datetime").orderBy(
        F.desc("crowd"), "minute_ts"
    )
    left = checkpoint(
        density_lookup.attach(
            moving.drop("reach").withColumnRenamed("vclid", "vclid_a")
        )
        .withColumn("datetime", local_day("minute_ts", tz))
        .withColumn("searches", F.row_number().over(density_window) >= min_minutes)
    )

    def select_encounters(pairs: DataFrame) -> DataFrame:
        nearby = pairs.filter("vclid_a < vclid_b").filter(
            distance_km("lon", "lat", "lon_b", "lat_b") <= radius_km
        )
        return nearby.selectExpr(
            *_PAIR_DAY_KEYS,
            "1L AS minutes",
            "minute_ts AS first_ts",
            "minute_ts AS last_ts",
        )

    # Salt the join by splitting dense cubes into blocks, spreading their comparisons across tasks.
    num_blocks_sql = f"ceil(crowd / {TRUCKS_PER_BLOCK})"
    salted_left = left.filter("searches").withColumn(
        "block", F.expr(f"explode(sequence(0L, {num_blocks_sql} - 1))")
    )
    salted_right = density_lookup.attach(right_by_cube).withColumn(
        "block", F.expr(f"pmod(xxhash64(vclid_b), {num_blocks_sql})")
    )
    candidates = checkpoint(
        _total(
            select_encounters(
                salted_left.join(salted_right.drop("crowd"), [*cube_keys, "block"])
            )
        )
    )

    deferred = candidates.select(*_PAIR_DAY_KEYS).join(
        left.filter("NOT searches"), ["vclid_a", "datetime"]
    )
    deferred_encounters = select_encounters(
        deferred.join(right, ["vclid_b", "minute_ts"])
    )
    return _total(candidates.unionByName(deferred_encounters)).filter(
        F.col("minutes") >= min_minutes
    )


def _total(encounters: DataFrame) -> DataFrame:
    return encounters.groupBy(*_PAIR_DAY_KEYS).agg(
        F.sum("minutes").alias("minutes"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def _with_cubes(positions: DataFrame, radius_km: float) -> DataFrame:
    """Add each position's grid `cube`, and `reach`, the up to eight cubes its search radius may overlap.

    Unlike a longitude/latitude grid, a 3D grid needs no special handling at the poles or the antimeridian.
    """
    scale = EARTH_RADIUS_KM / (radius_km * CUBE_SIDE_IN_RADII)
    margin = 1.001 / CUBE_SIDE_IN_RADII
    x, y, z = (
        f"sequence(floor({axis} - {margin:e}), floor({axis} + {margin:e}))"
        for axis in "xyz"
    )
    return positions.selectExpr(
        "*",
        f"{scale:.17e} * cos(radians(lat)) * cos(radians(lon)) AS x",
        f"{scale:.17e} * cos(radians(lat)) * sin(radians(lon)) AS y",
        f"{scale:.17e} * sin(radians(lat)) AS z",
    ).selectExpr(
        *positions.columns,
        "xxhash64(floor(x), floor(y), floor(z)) AS cube",
        f"flatten(flatten(transform({x}, i -> transform({y}, j -> transform({z}, k -> xxhash64(i, j, k)))))) AS reach",
    )
