"""Lag, lead, running totals and as-of joins over sliced rows; see `slices` for why and how rows are sliced."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.functions import ColumnOrName, as_column
from roadtally.functions.clock import (
    MICROS_PER_SECOND,
    add_seconds,
    micros_between,
    period_index,
)
from roadtally.operators.slices import SLICE_COLUMN, SLICE_SECONDS, slice_by_range

# Output name -> (aggregate, input). The aggregate must be able to merge its own partial results: sum, min or max.
Measures = Mapping[str, tuple[Callable[[ColumnOrName], Column], ColumnOrName]]


def _unpack_adjacent(
    df: DataFrame, previous: Sequence[str], following: Sequence[str]
) -> DataFrame:
    prev_exprs = [f"_before.{name} AS prev_{name}" for name in previous]
    next_exprs = [f"_after.{name} AS next_{name}" for name in following]
    return df.selectExpr("*", *prev_exprs, *next_exprs).drop("_before", "_after")


def with_adjacent(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add `prev_<column>` (lag) and `next_<column>` (lead) per key, regardless of the gap between rows.

    Most rows are resolved within their slice. Only the first and last row of each slice are windowed
    across the key's other slices.
    """
    prev_struct = F.struct(*previous or [order_by])
    next_struct = F.struct(*following or [order_by])
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order_by)
    df = sliced_df.withColumns(
        {
            "_before": F.lag(prev_struct).over(slice_window),
            "_after": F.lead(next_struct).over(slice_window),
        }
    )
    interior_slice_id = F.expr(
        f"IF(_before IS NULL OR _after IS NULL, NULL, {SLICE_COLUMN})"
    )
    boundary_window = Window.partitionBy(*keys, interior_slice_id).orderBy(order_by)
    df = df.withColumns(
        {
            "_before": F.coalesce("_before", F.lag(prev_struct).over(boundary_window)),
            "_after": F.coalesce("_after", F.lead(next_struct).over(boundary_window)),
        }
    )
    return _unpack_adjacent(df, previous, following)


def with_previous(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    columns: Sequence[str],
    initial_state: DataFrame | None = None,
) -> DataFrame:
    """Add `prev_<column>` like `with_adjacent`, but shuffle the rows only once, which is cheaper for wide rows.

    A carry-over row is prepended to each slice with the last values of the previous slice, or with the key's row
    in `initial_state`. The input is scanned twice and should be materialised. `order_by` must not be null.
    """
    last_values = sliced_df.groupBy(*keys, SLICE_COLUMN).agg(
        *(F.max_by(name, order_by).alias(name) for name in columns)
    )
    if initial_state is not None:
        last_values = last_values.unionByName(initial_state, allowMissingColumns=True)
    carry_over_rows = last_values.withColumns(
        {
            name: F.lag(name).over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
            for name in columns
        }
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(order_by)
    return (
        sliced_df.unionByName(carry_over_rows, allowMissingColumns=True)
        .withColumns(
            {f"prev_{name}": F.lag(name).over(slice_window) for name in columns}
        )
        .filter(F.isnotnull(order_by))
    )


def with_nearby(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap_seconds: int,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add lag and lead columns like `with_adjacent`, with nulls where the gap exceeds `max_gap_seconds`.

    Only one shuffle is needed, because rows near a time slice boundary are replicated into the adjacent
    slice. The result is sliced by time, and `find_runs` can reuse that partitioning.
    """
    slice_seconds = max(SLICE_SECONDS, max_gap_seconds)
    own_slice = period_index(time_col, slice_seconds)
    first_slice = (
        period_index(add_seconds(time_col, -max_gap_seconds), slice_seconds)
        if following
        else own_slice
    )
    last_slice = (
        period_index(add_seconds(time_col, max_gap_seconds), slice_seconds)
        if previous
        else own_slice
    )
    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(time_col)

    def get_adjacent_values(offset: int, columns: Sequence[str]) -> Column:
        is_within_gap = (
            F.abs(micros_between(F.lag(time_col, offset).over(slice_window), time_col))
            <= max_gap_seconds * MICROS_PER_SECOND
        )
        return F.when(
            is_within_gap,
            F.struct(
                *(
                    F.lag(name, offset).over(slice_window).alias(name)
                    for name in columns
                )
            ),
        )

    lag_specs = (("_before", 1, previous), ("_after", -1, following))
    replicated_df = df.withColumn(
        SLICE_COLUMN, F.explode(F.sequence(first_slice, last_slice))
    )
    adjacent_df = replicated_df.withColumns(
        {
            name: get_adjacent_values(offset, columns)
            for name, offset, columns in lag_specs
            if columns
        }
    )
    return _unpack_adjacent(
        adjacent_df.filter(F.col(SLICE_COLUMN) == own_slice), previous, following
    )


def with_running(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Measures,
) -> DataFrame:
    """Add each measure as a running aggregate per key, up to and including the current row.

    A carry-over row is prepended to each slice with the aggregates of all preceding slices. The input is
    scanned twice and should be materialised, as the output of `slice_by_range` already is.
    """
    df = sliced_df.withColumns(
        {name: as_column(value) for name, (_, value) in measures.items()}
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_rows = (
        df.groupBy(*keys, SLICE_COLUMN)
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
        .withColumns(
            {
                name: agg_func(name).over(preceding_window)
                for name, (agg_func, _) in measures.items()
            }
        )
        .dropna(how="all", subset=list(measures))
        .withColumn("_carried", F.lit(True))
    )
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(F.desc("_carried"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.unionByName(carry_over_rows, allowMissingColumns=True)
        .withColumns(
            {
                name: agg_func(name).over(running_window)
                for name, (agg_func, _) in measures.items()
            }
        )
        .filter("_carried IS NULL")
        .drop("_carried")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key. `order_by` should be unique within a key, as tied rows share a slice."""
    return with_running(
        slice_by_range(df, keys, order_by),
        keys,
        order_by,
        {output_col: (F.sum, F.lit(1))},
    ).drop(SLICE_COLUMN)


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    state_time_col: str,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, with nulls if there is none.

    A state with a null timestamp is valid from the beginning. Both sides are unioned into one timeline and
    scanned in order, so event-state pairs are never enumerated.
    """
    value_cols = [
        name for name in states.columns if name not in (*keys, state_time_col)
    ]
    state_rows = states.select(
        *keys,
        F.col(state_time_col).alias("_at"),
        F.struct(state_time_col, *value_cols).alias("_state"),
    )
    event_rows = events.select(
        *keys, F.col(event_time_col).alias("_at"), F.struct("*").alias("_event")
    )
    timeline = state_rows.unionByName(event_rows, allowMissingColumns=True)
    order_by = ["_at", "_event"]
    forward_filled = with_running(
        slice_by_range(timeline, keys, order_by),
        keys,
        order_by,
        {"_state": (F.max, "_state")},
    )
    return forward_filled.filter("_event IS NOT NULL").select("_event.*", "_state.*")
