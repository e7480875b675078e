"""The input tables and their declared schemas."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally.files import Folder
from roadtally.sources.jdbc import JdbcTable

TELEMETRY_SCHEMA = "seq bigint, received_at timestamp, device_key string, value string"
BUNDLE_SCHEMA = "seq bigint, received_at timestamp, value string"
PACKET_SCHEMA = "seq bigint, received_at timestamp, value binary"
STATEMENT_SCHEMA = "feed string, seq bigint, feed_no int, line_no int, statement string"
COUNTER_SCHEMA = (
    "flag string, vclid string, datetime string, type string, amount bigint"
)

FEED_SCHEMAS = {
    "telemetry": TELEMETRY_SCHEMA,
    "heartbeat_bundles": BUNDLE_SCHEMA,
    "fault_bundles": BUNDLE_SCHEMA,
    "packets": PACKET_SCHEMA,
}
SCHEMAS = {
    **FEED_SCHEMAS,
    "haul_telemetry": TELEMETRY_SCHEMA,
    "vehicles": "vcl_id string, vcl_no string, tmnlil_tmnl_id string, added_at timestamp",
    "field_dictionary": "tpd_id bigint, tpd_key string",
    "user_settings": "tus_tpd_id bigint, tus_appid string, tus_sendparam string, added_at timestamp",
    "notification_counters": f"{COUNTER_SCHEMA}, gj string",
    "packet_counters": COUNTER_SCHEMA,
}

# Either a directory containing `<name>.parquet` for every table, or a mapping of table name to location.
Tables = str | Mapping[str, str | JdbcTable]

_MIN_BYTES_PER_TASK = 256 * 2**10


def get_schema(name: str) -> str:
    """Return a table's DDL schema. Any table named `<feed>_bundles` uses the bundle schema."""
    if name == "statements":
        return STATEMENT_SCHEMA
    return BUNDLE_SCHEMA if name.endswith("_bundles") else SCHEMAS[name]


def resolve_table(tables: Tables, name: str) -> str | JdbcTable:
    return tables[name] if isinstance(tables, Mapping) else f"{tables}/{name}.parquet"


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a table from Parquet or JDBC with its declared schema."""
    location = resolve_table(tables, name)
    if isinstance(location, JdbcTable):
        return _cast_to_schema(location.read(spark), get_schema(name))
    return spark.read.schema(get_schema(name)).parquet(location)


def read_feed(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    """Read a feed, repartitioning it if needed to parallelize parsing.

    Parsing costs far more than reading, so a file-based feed with fewer partitions than cores is
    repartitioned first. A large feed is never shuffled.
    """
    feed_df = read_table(spark, tables, name)
    location = resolve_table(tables, name)
    parallelism = spark.sparkContext.defaultParallelism
    if isinstance(location, JdbcTable) or feed_df.rdd.getNumPartitions() >= parallelism:
        return feed_df
    num_partitions = min(
        parallelism, math.ceil(Folder(spark, location).size() / _MIN_BYTES_PER_TASK)
    )
    return feed_df.repartition(num_partitions, "seq") if num_partitions > 1 else feed_df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast a database table to the declared schema. A missing `added_at` (no history) is filled with nulls."""
    if "added_at" not in map(str.lower, df.columns):
        df = df.withColumn("added_at", F.lit(None))
    target_schema = StructType.fromDDL(schema)
    df = df.select(*target_schema.names).toDF(*target_schema.names)
    fields_to_cast = [
        field
        for field in target_schema
        if field.dataType != df.schema[field.name].dataType
    ]
    return df.withColumns(
        {field.name: F.col(field.name).cast(field.dataType) for field in fields_to_cast}
    )
