"""Pushdown predicates that let Parquet skip stored rows irrelevant to a batch. Relevant rows are never excluded."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadtally.functions.clock import HOUR, period_index

MAX_RANGES = 32
MAX_LISTED_VALUES = 256

# Epoch hours for the years 2000 and 2100. Bad timestamps outside these bounds are clamped into one range per side.
_FIRST_HOUR, _LAST_HOUR = 262_968, 1_139_568


def within_times_of(rows: DataFrame, time: str) -> Column:
    """Build a predicate covering all timestamps in `rows`: one range per hour, merging the closest to fit `MAX_RANGES`."""
    hour = F.least(
        F.greatest(period_index(time, HOUR), F.lit(_FIRST_HOUR)), F.lit(_LAST_HOUR)
    )
    hourly_bounds = (
        rows.select(time)
        .dropna()
        .groupBy(hour)
        .agg(F.unix_micros(F.min(time)), F.unix_micros(F.max(time)))
    )
    spans = sorted(span[1:] for span in hourly_bounds.collect())
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda index: spans[index - 1][1] - spans[index][0]
    )
    range_starts = [0, *sorted(indices_by_gap[: MAX_RANGES - 1])] if spans else []
    range_predicates = (
        F.expr(
            f"{time} >= timestamp_micros({spans[start][0]}) AND {time} <= timestamp_micros({spans[end - 1][1]})"
        )
        for start, end in zip(range_starts, [*range_starts[1:], len(spans)])
    )
    return reduce(operator.or_, range_predicates, F.lit(False))


def among_values_of(rows: DataFrame, column: str) -> Column:
    """Build an IN predicate from the distinct values of `column`.

    Above `MAX_LISTED_VALUES` the predicate is always true, since a long list would match most Parquet pages anyway.
    """
    values = [
        value
        for (value,) in rows.select(column)
        .distinct()
        .limit(MAX_LISTED_VALUES + 1)
        .collect()
    ]
    return (
        F.col(column).isin(values) if len(values) <= MAX_LISTED_VALUES else F.lit(True)
    )
