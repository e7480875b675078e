"""Split each key's ordered rows into slices to mitigate data skew.

A window partitioned by vehicle sends all rows of a high-volume vehicle to one task. The ordered operators
instead partition by (key, slice) and exchange only one or two rows per slice. These functions add the
slice ID column, `SLICE_COLUMN`, which must be non-decreasing in the sort order.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions import ColumnOrName, as_column
from roadtally.functions.clock import HOUR, period_index
from roadtally.operators.lineage import checkpoint
from roadtally.session import changed_settings

SLICE_COLUMN = "_slice"
SLICE_SECONDS = 6 * HOUR
SLICES_PER_PARTITION = 4


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scaled_shuffle_partitions(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> AbstractContextManager:
    """Return a context manager that sizes shuffles of `row_count` rows to at most about `rows_per_task` per task.

    By default, Spark never exceeds the session's partition count, and AQE coalesces partitions by compressed size
    down to one per core. Per-task sort memory then grows with the input, to many times that compressed size.
    """
    num_partitions = math.ceil(row_count / rows_per_task)
    if num_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return nullcontext()
    overrides = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return changed_settings(spark, overrides)


def slice_by_time(
    df: DataFrame, time_col: str, seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Assign fixed-duration slices without a shuffle. Slice size is bounded if timestamps are unique per key."""
    return df.withColumn(SLICE_COLUMN, period_index(time_col, seconds))


def slice_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Assign evenly sized slices for any data distribution, at the cost of a range shuffle.

    Range boundaries are sampled, so the result is checkpointed to ensure all consumers see the same slices.
    """
    return checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COLUMN, F.spark_partition_id()
        )
    )


def slice_by_boundaries(
    df: DataFrame, column: ColumnOrName, boundaries: Sequence[int]
) -> DataFrame:
    """Assign slices from known boundaries, which `compute_range_boundaries` can derive from an unparsed feed."""
    return df.withColumn(SLICE_COLUMN, count_boundaries_below(column, boundaries))


def compute_range_boundaries(
    df: DataFrame, column: ColumnOrName, num_slices: int | None = None
) -> list[int]:
    """Return approximate quantile boundaries of an integer column, defaulting to a few slices per shuffle partition."""
    num_slices = num_slices or SLICES_PER_PARTITION * get_shuffle_partitions(
        df.sparkSession
    )
    if num_slices == 1:
        return []
    probabilities = ", ".join(f"{i / num_slices:e}" for i in range(1, num_slices))
    quantiles = F.percentile_approx(
        column, F.expr(f"array({probabilities})"), 10 * num_slices
    )
    return sorted(set(df.agg(quantiles).first()[0] or ()))


def count_boundaries_below(column: ColumnOrName, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries strictly below the column value, using binary search."""
    if not boundaries:
        return F.lit(0)
    column = as_column(column)
    boundary_array = F.from_json(F.lit(str(list(boundaries))), "array<bigint>")
    strides = F.lit([1 << bit for bit in reversed(range(len(boundaries).bit_length()))])

    def advance_index(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.try_element_at(boundary_array, next_index) < column, next_index
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance_index)
