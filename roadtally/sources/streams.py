"""Streaming sources that read a feed from a landing folder or Kafka. Both return the feed's table schema."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally.operators.slices import get_shuffle_partitions
from roadtally.sources.tables import get_schema

MAX_TOPIC_PARTITIONS = 2**16

# A stopped consumer's position in each feed: the last `seq` it read from a file source, or the next offset
# to read for each partition of a Kafka topic.
Offsets = Mapping[str, int | Mapping[int | str, int]]

# Micro-batch size limits per shuffle partition, so that a backlog is processed in manageable batches.
BATCH_ROWS_PER_PARTITION = 500_000
BATCH_BYTES_PER_PARTITION = 64 * 2**20


def read_unthrottled_file_stream(
    spark: SparkSession, name: str, folder: str, **options: str
) -> DataFrame:
    """Stream the Parquet files under a folder, by default reading all new files in a single micro-batch."""
    return spark.readStream.load(
        folder, "parquet", get_schema(name), recursiveFileLookup="true", **options
    )


def read_file_stream(
    spark: SparkSession,
    name: str,
    folder: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a folder's Parquet files, oldest first and rate limited. `options` are passed to Spark's file source."""
    reader_options = dict(options or {})
    if "maxFilesPerTrigger" not in reader_options:
        reader_options.setdefault(
            "maxBytesPerTrigger",
            str(BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)),
        )
    return read_unthrottled_file_stream(spark, name, folder, **reader_options)


def build_kafka_options(
    spark: SparkSession,
    brokers: str,
    topic: str,
    start_offsets: Mapping[int | str, int] | None = None,
) -> dict[str, str]:
    """Build the Kafka source options for a topic. Spark requires `start_offsets` to list every partition."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "maxOffsetsPerTrigger": str(
            BATCH_ROWS_PER_PARTITION * get_shuffle_partitions(spark)
        ),
    }
    if isinstance(start_offsets, int):
        raise ValueError(
            f"topic {topic} needs an offset for each of its partitions, not one for all"
        )
    return options | (
        {"startingOffsets": json.dumps({topic: dict(start_offsets)})}
        if start_offsets
        else {}
    )


def kafka_feed(spark: SparkSession, name: str, options: Mapping[str, str]) -> DataFrame:
    """Stream a topic using the options from `build_kafka_options` plus any other Kafka source options."""
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load(), name
    )


def decode_partition_offset() -> tuple[Column, Column]:
    """Decode `partition_no` and `offset` from the `seq` column produced by `from_kafka_records`."""
    return F.expr(f"int(seq % {MAX_TOPIC_PARTITIONS})"), F.expr(
        f"seq DIV {MAX_TOPIC_PARTITIONS}"
    )


def from_kafka_records(records: DataFrame, name: str) -> DataFrame:
    """Convert Kafka records to a feed's schema.

    `seq` is unique within the topic and increases with the offset. It reflects per-device arrival order as long
    as producers key their records by device.
    """
    feed_df = records.selectExpr(
        f"offset * {MAX_TOPIC_PARTITIONS} + partition AS seq",
        "timestamp AS received_at",
        "key AS device_key",
        "value",
        "value AS statement",
        "topic AS feed",
        "0 AS feed_no",
        "0 AS line_no",
    )
    return feed_df.select(
        *(
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(get_schema(name))
        )
    )
