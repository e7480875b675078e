"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import ColumnOrName, as_column
from roadtally.operators.slices import SLICE_COLUMN, slice_by_range


def median_by_key(
    df: DataFrame, keys: Sequence[str], value_col: ColumnOrName, output_col: str
) -> DataFrame:
    """Return the median per key, averaging the two middle values for an even count. Null values and keys are skipped.

    Spark's built-in `median` buffers an entire group in one task's memory. This instead range-partitions the
    values into slices, uses cumulative counts to find the slices containing the median, and sorts only those.
    """
    value_counts = (
        df.groupBy(*keys, as_column(value_col).cast("double").alias("_value"))
        .count()
        .dropna()
    )
    value_counts = slice_by_range(value_counts, keys, ["_value"])
    key_window = Window.partitionBy(*keys)
    contains_median_sql = "_upto * 2 >= _total AND (_upto - {0}) * 2 <= _total"
    median_slices = (
        value_counts.groupBy(*keys, SLICE_COLUMN)
        .agg(F.sum("count").alias("_size"))
        .withColumns(
            {
                "_upto": F.sum("_size").over(key_window.orderBy(SLICE_COLUMN)),
                "_total": F.sum("_size").over(key_window),
            }
        )
        .filter(contains_median_sql.format("_size"))
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy("_value")
    return (
        value_counts.join(median_slices, [*keys, SLICE_COLUMN])
        .withColumn(
            "_upto", F.expr("_upto - _size") + F.sum("count").over(slice_window)
        )
        .filter(contains_median_sql.format("count"))
        .groupBy(*keys)
        .agg(F.avg("_value").alias(output_col))
    )
