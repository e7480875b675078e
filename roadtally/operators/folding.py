"""Merge rows that successive batches have appended for the same key."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.operators.lookup import LookupTable

# Version of the update that appended a row. It is 0 for base rows, which are written in full rather than as deltas.
VERSION = "since_version"
LATEST, EARLIEST = VERSION, f"-{VERSION}"


class MergeRule(NamedTuple):
    """Rule for merging rows with equal `keys`: sum the `sums` columns and take the maximum of the `maxima` columns.

    All other columns come from the row that maximises the SQL expression `winner`. A row with only keys and sums is
    dropped when all sums are zero, which is how it is retracted. Readers see only results matching the `shown`
    predicate. With `has_twins`, a key may have multiple version 0 rows, and its later sums are added to each of them.
    """

    keys: Sequence[str]
    sums: Sequence[str] = ()
    maxima: Sequence[str] = ()
    winner: str = LATEST
    shown: str = "true"
    has_twins: bool = False

    def __call__(self, rows: DataFrame) -> DataFrame:
        """Merge rows from any consecutive versions. The result can be merged again with earlier or later versions."""
        if not self.has_twins:
            return self._one_per_key(rows)
        keys = list(self.keys)
        base_rows = rows.filter(f"{VERSION} = 0")
        deltas = self._one_per_key(rows.filter(f"{VERSION} > 0"))
        delta_lookup = LookupTable(
            deltas.select(*keys, F.struct(*self.sums).alias("_added")), keys
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"_added.{name}") for name in self.sums
        }
        updated_rows = (
            delta_lookup.attach(base_rows, "left")
            .withColumns(totals)
            .select(*rows.columns)
        )
        return updated_rows.unionByName(
            deltas.join(base_rows.select(*keys).distinct(), keys, "left_anti")
        )

    def _one_per_key(self, rows: DataFrame) -> DataFrame:
        agg_templates = dict.fromkeys(self.sums, "sum({})") | dict.fromkeys(
            [*self.maxima, VERSION], "max({})"
        )
        agg_exprs = (
            F.expr(
                agg_templates.get(name, f"max_by({{}}, {self.winner})").format(name)
            ).alias(name)
            for name in rows.columns
            if name not in self.keys
        )
        merged = rows.groupBy(*self.keys).agg(*agg_exprs).select(*rows.columns)
        if {*self.keys, *self.sums, VERSION} == set(rows.columns):
            return merged.filter(" OR ".join(f"{name} <> 0" for name in self.sums))
        return merged
