"""Mutable tables for counters, alerts and streaming state."""

import uuid
from collections import deque
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from roadtally.files import Folder
from roadtally.functions.clock import local_date
from roadtally.operators.folding import VERSION, MergeRule
from roadtally.operators.lineage import cached
from roadtally.operators.pruning import among_values_of, within_times_of
from roadtally.sinks import LoadId
from roadtally.sources.tables import empty_table

FOLDERS_PER_MERGE = 4
READABLE_VERSIONS = 50
_DEFAULT_PARTITION = "all"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "1024"}


def day_partition(day: Column) -> Column:
    """Return a daily partition value. Dates outside 2000-2099 share one, so bad clocks can't add unbounded partitions."""
    return F.when(F.year(day).between(2000, 2099), day.cast("string")).otherwise(
        "other"
    )


def utc_day_partition(timestamp_col: str) -> Column:
    return day_partition(local_date(timestamp_col, "UTC"))


def _version_file(version: int) -> str:
    return f"versions/{version:012d}.json"


class StoredTable:
    """A partitioned Parquet table with atomic, idempotent updates. Supports one writer at a time.

    Plain Parquet cannot replace several partitions atomically or detect that a batch was already written.
    Each update therefore writes a new data folder, then a small version file listing each partition's folders and
    each writer's last load. Streams append only each batch's changes, which are merged on read by the `MergeRule`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        part: Column | None = None,
        fold: MergeRule | None = None,
        sort_by: str | None = None,
    ):
        """Open or create a table. Readers need only the path; writers also pass the layout and, if new, the schema.

        Files are sorted by `sort_by` to enable data skipping in `matching`.
        """
        self.spark = spark
        self.folder = Folder(spark, path)
        self._part = F.lit(_DEFAULT_PARTITION) if part is None else part.cast("string")
        self._clustering = [] if part is None else ["part"]
        self._sort_by = sort_by
        merge_metadata = {"fold": fold._asdict()} if fold else {}
        version_files = self.folder.names("versions/*.json")
        if version_files:
            self._state = self.folder.read_json(version_files[-1]) | merge_metadata
        elif schema:
            self._state = {
                "version": 0,
                "schema": schema,
                "parts": {},
                "loads": {},
                "properties": {},
            } | merge_metadata
            self.folder.write_json(_version_file(0), self._state)
        else:
            raise FileNotFoundError(f"no table at {path}")
        self.schema = StructType.fromDDL(self._state["schema"])
        self._fold = MergeRule(**self._state["fold"]) if "fold" in self._state else None
        self._sizes: dict[str, int] = {}
        self._written: set[str] = set()
        self._superseded: deque[set[str]] = deque()

    @property
    def parts(self) -> list[str]:
        return sorted(self._state["parts"])

    @property
    def properties(self) -> dict:
        """Small metadata values committed atomically with the data."""
        return self._state["properties"]

    @property
    def version(self) -> int:
        """The number of updates committed to the table."""
        return self._state["version"]

    @property
    def writers(self) -> set[str]:
        return set(self._state["loads"])

    def holds(self, load_id: LoadId) -> bool:
        return self._state["loads"].get(load_id.writer, -1) >= load_id.number

    def parts_of(self, rows: DataFrame) -> list[str]:
        return [
            row.part
            for row in rows.select(self._part.alias("part")).distinct().collect()
        ]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of the whole table by default."""
        return self._current(self.unfolded(parts))

    def unfolded(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the stored rows without applying the merge rule, so a key may have multiple rows."""
        return self._read_folders(self._folders(self.parts if parts is None else parts))

    def matching(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return current rows matching `rows` on `keys`, which must include `sort_by`. Evaluates `rows` repeatedly."""
        if not self.parts:
            return self.read()
        build_filter = (
            within_times_of
            if self.schema[self._sort_by].dataType == TimestampType()
            else among_values_of
        )
        pruned_df = self.unfolded(
            self.parts_of(rows) if self._clustering else None
        ).filter(build_filter(rows, self._sort_by))
        return self._current(
            pruned_df.join(rows.select(*keys).distinct(), list(keys), "left_semi")
        )

    def unseen(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose keys are not in the table yet. `rows` is evaluated repeatedly and should be cached."""
        return rows.join(
            self.matching(rows, keys).select(*keys), list(keys), "left_anti"
        )

    def replace(
        self,
        parts: Collection[str],
        rows: DataFrame,
        load_id: LoadId,
        properties: dict | None = None,
    ) -> None:
        """Atomically truncate the given partitions and insert `rows`. No-op if the load is already committed."""
        if not self.holds(load_id):
            self._commit(
                self._folders(parts), self._versioned(rows, 0), load_id, properties
            )

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: LoadId,
        properties: dict | None = None,
    ) -> None:
        """Rewrite the affected partitions as `combine(existing rows, changes_df)`. Suited to bulk loads."""
        if self.holds(load_id):
            return
        with cached(changes_df):
            partitions = self.parts_of(changes_df)
            self.replace(
                partitions,
                combine(self.read(partitions), changes_df),
                load_id,
                properties,
            )

    def append(
        self, rows: DataFrame, load_id: LoadId, properties: dict | None = None
    ) -> None:
        """Append rows idempotently, compacting only where several similarly sized folders have accumulated."""
        if self.holds(load_id):
            return
        rows = self._versioned(rows, self.version + 1)
        if folders_to_compact := [
            name
            for names in self._state["parts"].values()
            for name in self._worth_merging(names)
        ]:
            rows = self._read_folders(folders_to_compact).unionByName(rows)
            rows = self._fold(rows) if self._fold else rows
        self._commit(folders_to_compact, rows, load_id, properties)

    def _worth_merging(self, names: list[str]) -> list[str]:
        """Select the latest folders to compact, stopping before one with over twice the rows of all newer ones combined.

        A row is rewritten only when its folder grows by at least half, and even large partitions have few folders.
        """
        if len(names) < FOLDERS_PER_MERGE:
            return []
        self._sizes |= {
            name: self.folder.parquet_rows(name)
            for name in names
            if name not in self._sizes
        }
        start = len(names) - 1
        while start and self._sizes[names[start - 1]] <= 2 * sum(
            map(self._sizes.get, names[start:])
        ):
            start -= 1
        return names[start:] if len(names) - start >= FOLDERS_PER_MERGE else []

    def _commit(
        self,
        removed_folders: Collection[str],
        rows: DataFrame,
        load_id: LoadId,
        properties: dict | None,
    ) -> None:
        version, removed_folders = self.version + 1, set(removed_folders)
        data_path = f"data/{version:012d}-{uuid.uuid4().hex}"
        # Rebalance so that a small partition is written as one file and a large one is split across tasks.
        rebalanced_df = rows.withColumn("part", self._part).hint(
            "rebalance", *self._clustering
        )
        if self._sort_by:
            writer = rebalanced_df.sortWithinPartitions(
                "part", self._sort_by
            ).write.options(**_SMALL_PAGE_OPTIONS)
        else:
            writer = rebalanced_df.write
        writer.partitionBy("part").parquet(self.folder / data_path)

        added_folders = self.folder.names(f"{data_path}/part=*")
        folders_by_partition = {}
        for name in [*self._folders(self.parts), *added_folders]:
            if name not in removed_folders:
                folders_by_partition.setdefault(name.partition("/part=")[2], []).append(
                    name
                )
        new_state = self._state | {
            "version": version,
            "parts": folders_by_partition,
            "loads": self._state["loads"] | {load_id.writer: load_id.number},
            "properties": self.properties | (properties or {}),
        }
        self.folder.write_json(_version_file(version), new_state)
        self._written.update(added_folders, [_version_file(version)])
        self._superseded.append(
            self._written & {*removed_folders, _version_file(version - 1)}
        )
        self._sizes = {
            name: size
            for name, size in self._sizes.items()
            if name not in removed_folders
        }
        self._state = new_state
        self._drop_superseded()

    def _versioned(self, rows: DataFrame, version: int) -> DataFrame:
        return rows.selectExpr(*self.schema.names, f"{version}L AS {VERSION}")

    def _current(self, rows: DataFrame) -> DataFrame:
        return (
            self._fold(rows).filter(self._fold.shown) if self._fold else rows
        ).select(*self.schema.names)

    def _read_folders(self, names: Sequence[str]) -> DataFrame:
        schema = f"{self._state['schema']}, {VERSION} bigint"
        if not names:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(*(self.folder / name for name in names))
            .fillna({VERSION: 0})
        )

    def _folders(self, parts: Collection[str]) -> list[str]:
        return [name for part in parts for name in self._state["parts"].get(part, [])]

    def _drop_superseded(self) -> None:
        """Delete superseded files written by this instance once they are older than the versions retained for readers."""
        while len(self._superseded) > READABLE_VERSIONS:
            for name in self._superseded.popleft():
                self._written.remove(name)
                commit_path = name.partition("/part=")[0]
                self.folder.discard(
                    name
                    if any(other.startswith(commit_path) for other in self._written)
                    else commit_path
                )
