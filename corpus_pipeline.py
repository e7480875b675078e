"""From raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output and the table directory. All stages except the last
preserve their input columns, including any extra ones. Every stage returns an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.llm import jaccard, mixing, packing, quality, secret_scan
from roadtally.llm.tables import read_corpus_table, store
from roadtally.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the quality rules, including all rows with null, empty or short text."""
    return quality.filter_by_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate group and one copy of duplicate rows. All rows with a null id are kept."""
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars`. No rows are dropped, and null text yields a null count."""
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by temperature-scaled weights, downsampling the largest. Null counts as its own source."""
    return mixing.mix_documents(docs, mixing.compute_temperature_weights(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids and position. Null or empty text yields one end token."""
    return packing.pack_pieces(packing.tokenize_and_split(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output to Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = store(apply_stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the training sequences")
    arguments = parser.parse_args()
    packing.assemble_sequences(
        run_pipeline(build_session(), arguments.tables)
    ).write.parquet(arguments.output)
