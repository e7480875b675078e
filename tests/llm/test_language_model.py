"""Test the language model's exact token counts, probability normalisation and held-out likelihood."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from roadtally.llm import queries
from roadtally.llm.language_model import score_documents, train_language_model
from roadtally.llm.log_bilinear import LogBilinear
from tests.llm.support import make_documents, lowered_words, generate_words
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples


def compute_baseline(text: str | None, counts: Counter, total: int) -> dict:
    tokens = [*lowered_words(text), None]
    score = sum(
        math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for token in tokens
    )
    return {
        "n_tokens": len(tokens),
        "n_known": sum(token in counts for token in tokens),
        "base_score": score,
    }


def count_tokens(texts) -> Counter:
    return Counter(token for text in texts for token in [*lowered_words(text), None])


def test_network_learns_pattern_and_stays_normalised():
    vocab_size, rng = 30, np.random.default_rng(0)
    network = LogBilinear(np.full(vocab_size, 1 / vocab_size), classes=5)
    symbols = np.arange(60_000) * 7 % vocab_size
    network.train(symbols, np.array([0, len(symbols)]), 256, rng)
    continuations = np.column_stack(
        [np.tile([0, 7, 14], (vocab_size, 1)), np.arange(vocab_size)]
    )
    probabilities = np.exp(
        network.log_probabilities(continuations.ravel(), np.arange(vocab_size + 1) * 4)[
            3::4
        ]
    )
    assert probabilities.sum() == pytest.approx(1, abs=1e-5) and probabilities[21] > 0.9


def test_model_outperforms_exact_baseline_on_held_out_documents(spark, sample, corpus):
    held_out = {
        doc["doc_id"]: zlib.crc32(str(doc["doc_id"]).encode()) % 10 == 0
        for doc in corpus
    }
    counts = count_tokens(doc["text"] for doc in corpus if not held_out[doc["doc_id"]])
    total = counts.total()
    actual = collect_rows(queries.language_model_scores(spark, sample.tables))
    gain = sum(
        (row.pop("score") - row["base_score"]) * row["held_out"] for row in actual
    )
    assert gain > 0.05 * sum(row["n_tokens"] for row in actual if row["held_out"])
    expected = (
        {
            "doc_id": doc["doc_id"],
            "held_out": held_out[doc["doc_id"]],
            "train_tokens": total,
        }
        | compute_baseline(doc["text"], counts, total)
        for doc in corpus
    )
    assert_same_rows(actual, expected)


def test_scores_each_edge_case_row_with_head_and_tail_tokens(spark):
    train_rows = [
        (1, "a A a b b c d É"),
        (2, None),
        (None, "a\x0bb e"),
        (3, " ".join(generate_words(0, 100_000))),
    ]
    rows = [*train_rows, (4, ""), (5, "new a é"), (5, "new a é"), (5, "e")]
    model = train_language_model(
        make_documents(spark, train_rows), symbols=3, head_tokens=4
    )
    counts = count_tokens(text for _, text in train_rows)
    expected = [
        {"doc_id": doc_id} | compute_baseline(text, counts, counts.total())
        for doc_id, text in rows
    ]
    # With zero weights the network applies no correction, so scores must match the unigram model.
    model.network.weights[:] = 0
    scored = score_documents(make_documents(spark, rows), model)
    assert_same_rows(
        scored, (row | {"score": row["base_score"]} for row in expected), tolerance=1e-6
    )


def test_handles_empty_input(spark):
    model = train_language_model(make_documents(spark, []))
    assert score_documents(make_documents(spark, []), model).count() == 0
    assert collect_sorted_tuples(
        score_documents(make_documents(spark, [(1, "a b")]), model)
    ) == [(1, 3, 0, 0, 0)]
