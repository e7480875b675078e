"""Shared streaming utilities: micro-batch execution, quarantine and starting offsets."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadtally.files import Folder
from roadtally.operators.lineage import cached
from roadtally.sinks import LoadId
from roadtally.sinks.batch_log import BatchLog
from roadtally.sinks.runs import OnError, enforce_error_policy
from roadtally.sources.streams import Offsets, decode_partition_offset

BatchHandler = Callable[[DataFrame, LoadId], None]

# A downstream sink, such as a `KafkaTopic`, that receives each batch's `value` column after it is stored.
Forwarder = Callable[[DataFrame], None]

_FIRST_START = "first-start.json"


def start(
    stream_df: DataFrame, handler: BatchHandler, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Run `handler` on each micro-batch every `interval` (e.g. '5 seconds') or, if unset, until the backlog is processed."""
    sc = stream_df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # Force a read so Spark collects the batch's metrics, even if the sinks have already committed it.
            batch_df.count()
            handler(
                batch_df, LoadId(sc.getLocalProperty("sql.streaming.queryId"), batch_id)
            )

    writer = stream_df.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=checkpoint)


def observe_input(feed_df: DataFrame) -> DataFrame:
    """Report each batch's raw message count as `observedMetrics['input']` in the query's progress."""
    return feed_df.observe("input", F.count("*").alias("messages"))


def skip_backlog_once(stream_df: DataFrame, checkpoint: str) -> None:
    """On the first run only, advance the checkpoint past the source's backlog without reading it."""
    folder = Folder(stream_df.sparkSession, checkpoint)
    if not folder.has(_FIRST_START) and not folder.names("commits/[0-9]*"):
        noop_writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: None
        ).trigger(availableNow=True)
        noop_writer.start(checkpointLocation=checkpoint).awaitTermination()
        folder.write_json(_FIRST_START, {})


def get_initial_offsets(
    spark: SparkSession, offsets: Offsets, checkpoint: str
) -> Offsets:
    """Return the job's initial offsets. `offsets` is persisted on the first run and ignored on later runs."""
    folder = Folder(spark, checkpoint)
    if not folder.has(_FIRST_START):
        folder.write_json(_FIRST_START, dict(offsets))
    return folder.read_json(_FIRST_START)


def filter_from_offsets(
    feeds: Mapping[str, DataFrame], offsets: Offsets
) -> dict[str, DataFrame]:
    """Filter out each feed's already consumed rows, according to its entry in `offsets`."""

    def is_unconsumed(feed_offsets: int | Mapping[int | str, int]) -> Column:
        if isinstance(feed_offsets, int):
            return F.col("seq") > feed_offsets
        partition_no, offset = decode_partition_offset()
        start_offsets = F.map_from_arrays(
            F.lit(list(map(int, feed_offsets))), F.lit(list(feed_offsets.values()))
        )
        return offset >= F.zeroifnull(
            F.try_element_at(start_offsets.cast("map<int, bigint>"), partition_no)
        )

    return {
        name: (
            feed_df.filter(is_unconsumed(offsets[name])) if name in offsets else feed_df
        )
        for name, feed_df in feeds.items()
    }


class Quarantine(BatchLog):
    """Log of rejected rows and their errors. `item_no` is the point or line number, or null for an invalid payload."""

    def __init__(
        self, spark: SparkSession, output: str, on_error: OnError = "quarantine"
    ):
        schema = "feed string, seq bigint, item_no int, error string, payload binary"
        super().__init__(spark, f"{output}/quarantine", schema)
        self.on_error = on_error

    def take(
        self,
        df: DataFrame,
        load_id: LoadId,
        feed: str | None = None,
        item_no: str | None = None,
    ) -> None:
        """Quarantine rows with a non-null `error`, subject to `on_error`. If `feed` is omitted, use the `feed` column."""
        rejected_df = df.filter("error IS NOT NULL").select(
            (F.lit(feed) if feed else F.col("feed")).alias("feed"),
            "seq",
            F.expr(f"int({item_no or 'NULL'}) AS item_no"),
            "error",
            F.expr("binary(payload) AS payload"),
        )
        enforce_error_policy(rejected_df, self.on_error)
        if not rejected_df.isEmpty():
            self.append(rejected_df.hint("rebalance"), load_id)
