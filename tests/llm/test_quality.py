"""Tests for quality filtering: counts against a brute-force reference, and the bound on the false rejection rate."""

import math
import re
from collections import Counter
from fractions import Fraction

from pyspark.sql import functions as F

from roadtally.llm import queries
from roadtally.llm.quality import (
    max_allowed_failures,
    calibrate_slack_factors,
    filter_by_quality,
    evaluate_quality,
)
from roadtally.llm.tables import SCHEMAS
from tests.llm.support import make_documents, generate_words, table, split_words
from tests.support import assert_same_rows, collect_sorted_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_counts(doc_id: int | None, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = [
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    ]
    return dict(
        zip(
            BASE_COLUMNS,
            [
                doc_id,
                *counts,
                n_repeat_words,
                len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
            ],
        )
    )


def test_sample_matches_brute_force(spark, sample, corpus):
    actual = queries.document_quality(spark, sample.tables).select(*BASE_COLUMNS)
    assert_same_rows(
        actual, (compute_base_counts(doc["doc_id"], doc["text"]) for doc in corpus)
    )


def test_only_base_rule_applies_to_unlabelled_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a a a a"),
        *[(3, "😀 <b> A a\n \n \nx\xa0y\nx\xa0y\r\nx\xa0y")] * 2,
        (4, " ".join(generate_words(0, 25) * 2 + generate_words(1, 50))),
        (5, " ".join(generate_words(0, 25) * 2 + generate_words(1, 49))),
        (6, " ".join(generate_words(2, 49))),
        (7, " ".join(generate_words(3, 150_000) + ["la"] * 50_000)),
    ]
    empty_labels = table(spark, SCHEMAS["labels"], [])
    actual = evaluate_quality(make_documents(spark, rows), empty_labels).select(
        *BASE_COLUMNS, "kept"
    )
    expected = [compute_base_counts(*row) for row in rows]
    assert_same_rows(
        actual, (row | {"kept": not row["base_failed"]} for row in expected)
    )
    assert filter_by_quality(make_documents(spark, []), empty_labels).count() == 0


def test_max_allowed_failures_matches_exact_binomial_test(spark):
    def compute_critical_value(trials: int) -> int:
        cdf, k = 0, -1
        while (
            cdf := cdf
            + Fraction(math.comb(trials, k + 1) * 19 ** (trials - k - 1), 20**trials)
        ) <= 0.01:
            k += 1
        return k

    sizes = [0, 1, 89, 90, 500, 20_000]
    df = spark.createDataFrame([(size,) for size in sizes], "n bigint")
    assert collect_sorted_tuples(
        df.withColumn("k", max_allowed_failures(F.col("n"), 0.05, 0.01))
    ) == [(n, compute_critical_value(n)) for n in sizes]


def test_calibration_bounds_false_rejection_rate_in_every_stratum(spark):
    # Severities are uniform on [0, 2), so a slack factor s has a true false rejection rate of 1 - s / 2.
    holdout = spark.range(200_000).selectExpr(
        "string(id % 100) AS stratum", "pmod(hash(id), 10000) / 5000 AS severity"
    )
    slack_factors = [
        slack
        for (slack,) in collect_sorted_tuples(
            calibrate_slack_factors(holdout, 0.05, 0.95), "slack"
        )
    ]
    assert (
        len(slack_factors) == 100
        and 1.9 <= min(slack_factors)
        and max(slack_factors) <= 1.96
    )


def test_rejects_low_quality_documents_only_in_strata_with_enough_labels(spark):
    def make_text(doc_id: int) -> str:
        return (" ### " if doc_id % 10 == 0 else " ").join(generate_words(doc_id, 60))

    rows = [
        (
            doc_id,
            make_text(doc_id),
            "en" if doc_id < 300 else None if doc_id < 600 else "rare",
        )
        for doc_id in range(630)
    ]
    labels = [(doc_id, int(doc_id % 10 > 0)) for doc_id in range(20, 630)] + [
        (21, None),
        (None, 0),
        (22, 1),
    ]
    docs = make_documents(
        spark,
        [
            *rows,
            (None, make_text(1), "en"),
            (None, make_text(0), "en"),
            (1, "too short", "en"),
        ],
    )
    filtered_df = filter_by_quality(docs, table(spark, SCHEMAS["labels"], labels))
    assert filtered_df.columns == docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (None,),
        *((doc_id,) for doc_id in range(630) if doc_id % 10 or doc_id >= 600),
    ]
