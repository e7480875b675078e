"""Gaps-and-islands grouping and sessionization that avoid shuffling all rows of a key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roadtally.functions.clock import MICROS_PER_SECOND, micros_between, period_index
from roadtally.operators.ordered import Measures
from roadtally.operators.slices import SLICE_COLUMN


def _build_partial_aggregates(measures: Measures) -> list[Column]:
    return [agg_func(value).alias(name) for name, (agg_func, value) in measures.items()]


def _build_merge_aggregates(measures: Measures) -> list[Column]:
    return [agg_func(name).alias(name) for name, (agg_func, _) in measures.items()]


def _assign_run_id(continues_run: Column, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(F.when(continues_run, 0).otherwise(1)).over(cumulative_window)


def find_runs(
    sliced_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    same: Sequence[str] = (),
    max_gap: int | None = None,
    measures: Measures | None = None,
) -> DataFrame:
    """Group each key's consecutive rows into maximal runs with equal `same` values and no gap over `max_gap` seconds.

    Timestamps must be unique within a key. Returns one row per run with the keys, `same`, `first_at`, `last_at`,
    `rows` and the measures. Runs are first computed within each slice; only those at a slice boundary are
    candidates for merging across slices.
    """
    measures = {
        "first_at": (F.min, time_col),
        "last_at": (F.max, time_col),
        "rows": (F.sum, F.lit(1)),
        **(measures or {}),
    }

    def continues_run(start_col: str, end_col: str, window: WindowSpec) -> Column:
        gap = micros_between(F.lag(end_col).over(window), start_col)
        condition = (
            F.isnotnull(gap) if max_gap is None else gap <= max_gap * MICROS_PER_SECOND
        )
        for name in same:
            condition &= F.equal_null(F.lag(name).over(window), name)
        return condition

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_col)
    partial_runs = (
        sliced_df.withColumns(
            {
                "_follows": continues_run(time_col, time_col, slice_window),
                "_closes": F.isnull(F.lead(time_col).over(slice_window)),
            }
        )
        .withColumn("_piece", _assign_run_id(F.col("_follows"), slice_window))
        .groupBy(*keys, SLICE_COLUMN, "_piece", *same)
        .agg(F.max("_closes").alias("_closes"), *_build_partial_aggregates(measures))
        .withColumn("_lane", F.expr(f"IF(_piece = 1 OR _closes, NULL, {SLICE_COLUMN})"))
    )
    merge_window = Window.partitionBy(*keys, "_lane").orderBy("first_at")
    return (
        partial_runs.withColumn(
            "_follows", continues_run("first_at", "last_at", merge_window)
        )
        .withColumn(
            "_run", _assign_run_id(F.expr("_follows AND _piece = 1"), merge_window)
        )
        .groupBy(*keys, "_lane", "_run", *same)
        .agg(*_build_merge_aggregates(measures))
        .drop("_lane", "_run")
    )


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge each key's intervals into sessions when they overlap or are at most `max_gap` seconds apart.

    For point events, pass the same column as `start_col` and `end_col`. Returns the keys, `first_at`, `last_at`
    and the measures. Intervals starting in the same `max_gap`-second bucket always share a session, so they are
    pre-aggregated before the shuffle, leaving one row per key and bucket regardless of the key's volume.
    """
    measures = {
        "first_at": (F.min, start_col),
        "last_at": (F.max, end_col),
        **(measures or {}),
    }
    key_window = Window.partitionBy(*keys).orderBy("first_at")
    previous_max_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, period_index(start_col, max_gap).alias("_period"))
        .agg(*_build_partial_aggregates(measures))
        .withColumn(
            "_follows",
            micros_between(previous_max_end, "first_at") <= max_gap * MICROS_PER_SECOND,
        )
        .withColumn("_session", _assign_run_id(F.col("_follows"), key_window))
        .groupBy(*keys, "_session")
        .agg(*_build_merge_aggregates(measures))
        .drop("_session")
    )
