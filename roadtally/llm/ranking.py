"""Skew-tolerant ranking of rows within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.operators.slices import get_shuffle_partitions


def with_shuffled_rank(
    df: DataFrame,
    group_col: str,
    id_cols: Sequence[str],
    seed: int = 0,
    size_col: str | None = None,
) -> DataFrame:
    """Add `rank`: the count (or `size_col` sum) of preceding rows in the group, ordered by a hash of `id_cols`.

    Each window partition covers one slice of a group's hash range, and a prefix sum of the slice totals gives each
    slice's offset. Ranks do not depend on the number of slices. `group_col` must not be null, and `df` is read twice.
    """
    slice_width = 2**62 // get_shuffle_partitions(df.sparkSession) + 1
    weight = F.col(size_col) if size_col else F.lit(1)
    hashed = df.withColumn(
        "_draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), *id_cols), 2)
    )
    sliced = hashed.withColumn("_slice", F.expr(f"_draw div {slice_width}"))
    totals = sliced.groupBy(group_col, "_slice").agg(F.sum(weight).alias("_total"))
    offset = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_slice")
    ) - F.col("_total")
    window = (
        Window.partitionBy(group_col, "_slice")
        .orderBy("_draw", *id_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = sliced.join(
        totals.select(group_col, "_slice", offset.alias("_first")),
        [group_col, "_slice"],
    )
    return with_offsets.select(
        *df.columns,
        (F.col("_first") + F.sum(weight).over(window) - weight).alias("rank"),
    )
