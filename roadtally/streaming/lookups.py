"""Vehicle and subscription lookups for each micro-batch of the position feed."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.functions.clock import period_ceiling, period_start
from roadtally.operators.slices import count_boundaries_below
from roadtally.positions.subscriptions import Layout, load_layout, load_past_layouts
from roadtally.positions.vehicles import VehicleLookup, with_vehicle_as_loaded
from roadtally.session import run_concurrently
from roadtally.sources.tables import Tables, read_table


class ActiveLookups(NamedTuple):
    """A batch's vehicle enrichment function, its layouts, and an expression for each row's layout index."""

    with_vehicle: Callable[[DataFrame], DataFrame]
    layouts: Sequence[Layout]
    layout_no: Column


class StaticLookups:
    """Lookups loaded once at job startup."""

    def __init__(self, spark: SparkSession, tables: Tables, app: str):
        read = partial(read_table, spark, tables)
        with_vehicle, layout = run_concurrently(
            spark,
            lambda: VehicleLookup(read("vehicles")),
            lambda: load_layout(read("field_dictionary"), read("user_settings"), app),
        )
        self._in_force = ActiveLookups(with_vehicle, [layout], F.lit(0))

    def for_batch(self, batch_df: DataFrame) -> ActiveLookups:
        return self._in_force


class RefreshingLookups:
    """Lookups that are reloaded whenever the feed's `received_at` crosses a refresh boundary.

    Each message sees the lookup rows as of its own refresh boundary. The output is therefore the same whether
    the job is caught up or processing a backlog in which one batch spans many refresh intervals.
    """

    def __init__(
        self, spark: SparkSession, tables: Tables, app: str, refresh_seconds: int
    ):
        self._read = partial(read_table, spark, tables)
        self._app = app
        self._seconds = refresh_seconds
        self._refresh = F.unix_micros(period_start("received_at", refresh_seconds))
        self._loaded: dict[tuple[int, int], ActiveLookups] = {}

    def for_batch(self, batch_df: DataFrame) -> ActiveLookups:
        first_refresh, last_refresh = (
            refresh or 0
            for refresh in batch_df.agg(
                F.min(self._refresh), F.max(self._refresh)
            ).first()
        )
        if (first_refresh, last_refresh) not in self._loaded:
            self._loaded = {
                (first_refresh, last_refresh): ActiveLookups(
                    self._vehicles(first_refresh, last_refresh),
                    *self._layouts(first_refresh, last_refresh),
                )
            }
        return self._loaded[first_refresh, last_refresh]

    def _vehicles(
        self, first_refresh: int, last_refresh: int
    ) -> Callable[[DataFrame], DataFrame]:
        vehicles_df = self._read("vehicles").filter(
            f"added_at IS NULL OR unix_micros(added_at) <= {last_refresh}"
        )
        if first_refresh == last_refresh:
            return VehicleLookup(vehicles_df)
        return partial(
            with_vehicle_as_loaded, register=vehicles_df, refresh_seconds=self._seconds
        )

    def _layouts(
        self, first_refresh: int, last_refresh: int
    ) -> tuple[list[Layout], Column]:
        """Return the layouts at the first refresh and each later one with new settings, plus each row's layout index."""
        settings_df = self._read("user_settings").filter(
            F.col("tus_appid") == self._app
        )
        effective_at = F.unix_micros(period_ceiling("added_at", self._seconds))
        changes_df = (
            settings_df.filter(effective_at.between(first_refresh + 1, last_refresh))
            .select(effective_at)
            .distinct()
        )
        change_times = sorted(change_time for (change_time,) in changes_df.collect())
        layouts = load_past_layouts(
            self._read("field_dictionary"),
            settings_df,
            self._app,
            [first_refresh, *change_times],
        )
        return layouts, count_boundaries_below(self._refresh + 1, change_times)
