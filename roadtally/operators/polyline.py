"""Douglas-Peucker line simplification for any number of lines of any length."""

import sys
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.operators.lineage import checkpoint, stage
from roadtally.operators.lookup import LookupTable

MAX_POINTS_PER_STRETCH = 50_000

# Pickle this module by value so executors can run the NumPy code without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simplify(
    points: DataFrame, keys: Sequence[str], order_by: str, tolerance: float
) -> DataFrame:
    """Return the points (`x`, `y`) of each line that Douglas-Peucker retains. `order_by` must be unique within a line.

    Segments that fit in one task are simplified in memory. Longer ones are first split at their farthest point
    until they fit. These are the same Douglas-Peucker steps run as Spark aggregations, so the result is identical.
    """
    segment_keys = [*keys, "_stretch"]
    point = F.struct(
        order_by, *(name for name in points.columns if name not in (*keys, order_by))
    )
    initial_segment = F.lit(None).cast(points.schema[order_by].dataType)
    pending = checkpoint(
        points.select(*keys, initial_segment.alias("_stretch"), point.alias("point"))
    )
    simplified_parts = []
    while True:
        segment_aggs = (
            F.min("point").alias("head"),
            F.max("point").alias("tail"),
            F.count("*").alias("points"),
        )
        oversized_segments = LookupTable(
            _with_segment_id(pending, segment_keys)
            .groupBy("_id")
            .agg(*segment_aggs)
            .filter(F.col("points") > MAX_POINTS_PER_STRETCH),
            ["_id"],
        )
        if not oversized_segments.size_bytes:
            break
        joined = oversized_segments.attach(
            _with_segment_id(pending, segment_keys), "left"
        )
        simplified_parts.append(
            _simplify_locally(joined.filter("points IS NULL"), keys, tolerance)
        )
        pending = stage(
            _split_at_farthest(
                joined.filter("points IS NOT NULL"), keys, order_by, tolerance
            )
        )
    final_part = _simplify_locally(pending, keys, tolerance)
    return (
        reduce(DataFrame.unionByName, simplified_parts, final_part).distinct()
        if simplified_parts
        else final_part
    )


def _with_segment_id(points: DataFrame, segment_keys: Sequence[str]) -> DataFrame:
    return points.withColumn("_id", F.struct(*segment_keys))


def _split_at_farthest(
    points: DataFrame, keys: Sequence[str], order_by: str, tolerance: float
) -> DataFrame:
    """Split each segment at its farthest point, or keep only its endpoints if that point is within `tolerance`."""
    distances = (
        points.selectExpr("*", "tail.x - head.x AS dx", "tail.y - head.y AS dy")
        .selectExpr("*", "point.x - head.x AS px", "point.y - head.y AS py")
        .selectExpr(
            "*",
            "least(greatest(try_divide(px * dx + py * dy, dx * dx + dy * dy), 0D), 1D) AS along",
        )
        .selectExpr("*", "px - along * dx AS ox", "py - along * dy AS oy")
        .selectExpr("*", "sqrt(ox * ox + oy * oy) AS distance")
    )
    farthest = F.expr(
        f"min(struct(-distance AS nearness, point.{order_by} AS at)) AS farthest"
    )
    target_segments = F.expr(f"""
        CASE WHEN -farthest.nearness <= {tolerance:f} THEN IF(point IN (head, tail), array(head.{order_by}), array())
             WHEN point.{order_by} < farthest.at THEN array(head.{order_by})
             WHEN point.{order_by} > farthest.at THEN array(farthest.at)
             ELSE array(head.{order_by}, farthest.at) END
    """)
    split_points = LookupTable(distances.groupBy("_id").agg(farthest), ["_id"])
    return split_points.attach(points).select(
        *keys, F.explode(target_segments).alias("_stretch"), "point"
    )


def _simplify_locally(
    points: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    @F.arrow_udf("array<boolean>")
    def compute_keep_mask(xs: pa.Array, ys: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(xs.value_lengths().to_numpy())])
        mask = _douglas_peucker_mask(
            xs.flatten().to_numpy(), ys.flatten().to_numpy(), offsets, tolerance
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(mask))

    lines = points.groupBy(*keys, "_stretch").agg(
        F.sort_array(F.collect_list("point")).alias("line")
    )
    lines_with_mask = lines.withColumn("keeps", compute_keep_mask("line.x", "line.y"))
    return lines_with_mask.selectExpr(
        *keys, "inline(filter(line, (point, place) -> keeps[place]))"
    )


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated lines, vectorising each step over all pending segments."""
    mask = np.zeros(len(x), bool)
    starts, ends = offsets[:-1], offsets[1:] - 1
    mask[starts] = mask[ends] = True
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        sizes = ends - starts - 1
        interior_offsets = np.cumsum(sizes) - sizes
        start_idx = np.repeat(starts, sizes)
        end_idx = np.repeat(ends, sizes)
        interior_idx = (
            start_idx + 1 + np.arange(sizes.sum()) - np.repeat(interior_offsets, sizes)
        )

        dx = x[end_idx] - x[start_idx]
        dy = y[end_idx] - y[start_idx]
        px = x[interior_idx] - x[start_idx]
        py = y[interior_idx] - y[start_idx]
        length_squared = dx * dx + dy * dy
        projection = np.clip(
            (px * dx + py * dy) / np.where(length_squared > 0, length_squared, 1), 0, 1
        )
        distance = np.sqrt((px - projection * dx) ** 2 + (py - projection * dy) ** 2)

        max_distance = np.maximum.reduceat(distance, interior_offsets)
        farthest_idx = np.minimum.reduceat(
            np.where(distance == np.repeat(max_distance, sizes), interior_idx, len(x)),
            interior_offsets,
        )
        should_split = max_distance > tolerance
        mask[farthest_idx[should_split]] = True
        starts = np.concatenate([starts[should_split], farthest_idx[should_split]])
        ends = np.concatenate([farthest_idx[should_split], ends[should_split]])
    return mask
