"""Queries that run each operator on its full corpus table. Each takes a SparkSession and the tables directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtally.files import create_scratch_folder
from roadtally.llm import (
    jaccard,
    language_model,
    mixing,
    packing,
    passages,
    personal_data,
    quality,
    secret_scan,
    vector_search,
    warc,
)
from roadtally.llm.spans import summarize_spans
from roadtally.llm.tables import read_corpus_table


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and return each record's payload metadata and revisit reference."""
    archive_dir = create_scratch_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, tables_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir).select(
        F.col("headers")["warc-page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("headers")["warc-refers-to-page-id"].cast("long").alias("refers_to"),
        "error",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language model on 90% of the documents and return each document's log10 score and unigram baseline."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = language_model.train_language_model(docs.filter(~is_held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    scores = language_model.score_documents(docs, model).withColumn(
        "held_out", is_held_out
    )
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the credentials and random strings detected in each document."""
    return summarize_spans(
        secret_scan.find_secrets(read_corpus_table(spark, tables_dir, "documents")),
        secret_scan.DETECTORS,
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by fixed-point inner product (10 fractional bits)."""
    embeddings = read_corpus_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", vector_search.to_fixed_point(F.col("embedding"), 1024).alias("vector")
    )
    query_vectors = vectors.filter("vec_id % 100 = 0").withColumnRenamed(
        "vec_id", "query_id"
    )
    return vector_search.search(
        vector_search.build_vector_index(vectors), query_vectors, k=10
    )


def deduplicated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words, keeping the first, and return each text with its removed spans."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return passages.remove_passages(
        docs, passages.find_repeated_passages(docs)
    ).selectExpr(
        "doc_id",
        "size(passages) AS n_passages",
        "coalesce(array_max(passages.n_words), 0) AS longest_passage_words",
        "sort_array(array_distinct(passages.source_id)) AS source_ids",
        "array_join(transform(passages, cut -> concat_ws(':', cut.start, cut.end)), ',') AS removed_spans",
        "text",
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack document pieces into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = packing.tokenize_and_split(
        read_corpus_table(spark, tables_dir, "documents")
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity of four-word shingles."""
    return jaccard.find_similarity_classes(
        read_corpus_table(spark, tables_dir, "documents"),
        shingle_words=4,
        threshold=0.85,
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the PII in each document, detected by regex patterns and by a tagger trained on their matches."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    tagger = personal_data.train_tagger(personal_data.label_by_patterns(docs))
    return summarize_spans(
        personal_data.find_personal_data(docs, tagger), personal_data.DETECTORS
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the rules calibrated for its language."""
    results = quality.evaluate_quality(
        *(
            read_corpus_table(spark, tables_dir, name)
            for name in ("documents", "labels")
        )
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "severity", "slack"
    )


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's position in a temperature-weighted mixture that downweights the largest sources."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return mixing.schedule_sources(docs, mixing.compute_temperature_weights(docs))
