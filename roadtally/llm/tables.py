"""Corpus table schemas and DataFrame helpers shared by the operators."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadtally.files import Folder, create_scratch_folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>",
}

_MIN_BYTES_PER_TASK = 256 * 2**10
_SMALL_TABLE_BYTES = 16 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read `<tables_dir>/<name>.parquet`, repartitioning small single-file tables to increase parallelism."""
    path = f"{tables_dir}/{name}.parquet"
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if (
        len(df.inputFiles()) > 1
        or (size_bytes := Folder(spark, path).size()) > _SMALL_TABLE_BYTES
    ):
        return df
    num_partitions = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(size_bytes / _MIN_BYTES_PER_TASK),
    )
    return df.repartition(num_partitions, df.columns[0]) if num_partitions > 1 else df


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the `TOKENIZER_DIR` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"pass the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def store(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the shared scratch folder and immediately clean up their shuffle files.

    Otherwise, shuffle files from every step of an operator accumulate until the next garbage collection.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'corpus')}/rows"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def sample_rows(df: DataFrame, limit: int, *hash_cols: str | Column) -> DataFrame:
    """Sample at most `limit` rows by the hash of `hash_cols`, so the sample does not depend on partitioning."""
    return (
        df.withColumn("_draw", F.xxhash64(*hash_cols))
        .orderBy("_draw")
        .limit(limit)
        .drop("_draw")
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row whose text sorts last for each non-null id. Returns `doc_id` and the input `row` as a struct."""
    df = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.struct("*").alias("row")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    return (
        df.repartition("doc_id")
        .withColumn("place", row_number)
        .filter("place = 1")
        .drop("place")
    )
