"""Replay recorded feeds through a streaming job to test it or rebuild its tables."""

import math
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.files import Folder, create_scratch_folder
from roadtally.functions import ColumnOrName
from roadtally.operators.slices import (
    count_boundaries_below,
    compute_range_boundaries,
    get_shuffle_partitions,
)
from roadtally.sources.streams import (
    BATCH_ROWS_PER_PARTITION,
    read_unthrottled_file_stream,
)

BATCHES = 3
_BACKLOG = -1


class Replay:
    """Splits feeds into chunks at shared range boundaries and delivers them to landing folders one at a time.

    Feeds are split on `order_by` into `num_batches` chunks, or more if a chunk would be too large for a micro-batch.
    Rows matching `backlog` are delivered first, as a separate chunk. `feeds` has one stream per landing folder.
    """

    def __init__(
        self,
        recorded_feeds: Mapping[str, DataFrame],
        num_batches: int = BATCHES,
        order_by: ColumnOrName = "seq",
        backlog: Column | None = None,
    ):
        is_live = F.lit(True) if backlog is None else ~backlog
        sort_keys_df = reduce(
            DataFrame.union,
            (
                feed_df.filter(is_live).select(order_by)
                for feed_df in recorded_feeds.values()
            ),
        )
        spark = sort_keys_df.sparkSession
        required_batches = math.ceil(
            sort_keys_df.count()
            / (BATCH_ROWS_PER_PARTITION * get_shuffle_partitions(spark))
        )
        boundaries = compute_range_boundaries(
            sort_keys_df.toDF("position"),
            "position",
            max(num_batches, required_batches),
        )
        chunk_id = F.when(
            is_live, count_boundaries_below(order_by, boundaries)
        ).otherwise(_BACKLOG)

        self._folder = Folder(spark, create_scratch_folder(spark, "replay"))
        self._pieces = range(0 if backlog is None else _BACKLOG, len(boundaries) + 1)
        for name, feed_df in recorded_feeds.items():
            feed_df.withColumn("piece", chunk_id).write.partitionBy("piece").parquet(
                self._folder / f"waiting/{name}"
            )
        self.feeds = {
            name: read_unthrottled_file_stream(
                spark, name, self._folder.make(f"landing/{name}")
            )
            for name in recorded_feeds
        }

    def play(self, start_job: Callable[[], StreamingQuery]) -> int:
        """Deliver each chunk while the job is stopped, then run the job until it catches up. Return the input row count."""
        rows_read = 0
        for chunk_id in self._pieces:
            for name in self.feeds:
                if self._folder.has(staged_path := f"waiting/{name}/piece={chunk_id}"):
                    self._folder.publish(staged_path, f"landing/{name}/piece{chunk_id}")
            query = start_job()
            query.awaitTermination()
            rows_read += sum(progress.numInputRows for progress in query.recentProgress)
        return rows_read
