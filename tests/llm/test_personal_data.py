"""Tests for PII detection: regex patterns, tagger numerics and held-out accuracy. All personal data is synthetic."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from roadtally.llm import queries
from roadtally.llm.personal_data import (
    DETECTORS,
    find_personal_data,
    label_by_patterns,
    train_tagger,
)
from roadtally.llm.spans import Span, summarize_spans
from roadtally.llm.tagger import SpanTagger, viterbi
from tests.llm.support import make_documents, generate_words
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples

BASE_COLUMNS = ("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")


def is_card(text: str) -> bool:
    digits = [int(digit) for digit in reversed(text) if digit.isdigit()]
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= sum(map(str.isdigit, text)) <= 15,
    ),
}


def scan_with_regex(doc_id: int | None, text: str | None) -> dict:
    spans = sorted(
        (match.start(), order, kind, match.end())
        for order, (kind, (pattern, is_valid)) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    digest = hashlib.sha256(
        ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans).encode()
    ).hexdigest()
    return dict(
        zip(
            BASE_COLUMNS,
            [
                doc_id,
                *(sum(span[2] == kind for span in spans) for kind in PATTERNS),
                digest,
            ],
        )
    )


def make_labelled_text(seed: int, num_spans: int) -> tuple[str, list[Span]]:
    """Generate text with labelled staff IDs and local phone numbers that no regex covers, plus years as negatives."""
    rng, text, spans = random.Random(seed), "", []
    for _ in range(num_spans):
        text += " ".join(
            [
                *generate_words(rng.random(), rng.randint(2, 9)),
                str(rng.randint(1900, 2100)),
                "and ",
            ]
        )
        kind, template = rng.choice(
            [("staff", "ID/#####"), ("phone", "(###) ###-####")]
        )
        spans.append(Span(kind, len(text), len(text) + len(template)))
        text += re.sub("#", lambda _: str(rng.randrange(10)), template) + " "
    return text, spans


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3, 40)) + [[1.5], [0], [0]]
    transitions = rng.normal(size=(3, 3))
    paths = np.array(list(itertools.product(range(3), repeat=5)))
    scores = (
        emissions[np.arange(5), paths].sum(axis=1)
        + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)[:, None]
    )
    assert (viterbi(emissions, transitions).T == paths[scores.argmax(axis=0)]).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tagger = SpanTagger(["kind"], hidden=3, embedding=2)
    tagger.weights = {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in tagger.weights.items()
    }
    batch = rng.integers(0, 129, (6, 4)), rng.integers(0, 3, (6, 4))
    loss, gradients = tagger.loss_and_gradients(*batch)
    for name, values in tagger.weights.items():
        values += (delta := rng.normal(0, 1e-7, values.shape))
        assert tagger.loss_and_gradients(*batch)[0] - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )
        values -= delta


def test_trained_tagger_generalizes_to_long_unseen_text(spark):
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    tagger = train_tagger(
        spark.createDataFrame(
            [make_labelled_text(seed, 3) for seed in range(400)], schema
        )
    )
    text, spans = make_labelled_text(-1, 500)
    for window in (384, 80):
        predicted = tagger.tag(pa.array(["", text]), window=window)[1]
        assert len(set(predicted) & set(spans)) >= 0.98 * max(
            len(predicted), len(spans)
        )
    docs = make_documents(spark, [(1, "ring (555) 010-9999 or write to a@b.example")])
    report = summarize_spans(find_personal_data(docs, tagger), DETECTORS)
    assert collect_sorted_tuples(report, "spans") == [
        ("likely_phone:5:19,email:32:43",)
    ]


def test_sample_matches_regex_reference_and_tagger_agrees(spark, sample, corpus):
    actual = collect_rows(queries.document_personal_data(spark, sample.tables))
    base_rows = [{name: row[name] for name in BASE_COLUMNS} for row in actual]
    assert_same_rows(
        base_rows, (scan_with_regex(doc["doc_id"], doc["text"]) for doc in corpus)
    )
    match_count = sum(row[f"n_{kind}"] for row in actual for kind in PATTERNS)
    assert (
        sum(row["n_confirmed"] for row in actual)
        >= 0.9 * match_count
        >= 9 * sum(row["n_added"] for row in actual)
    )


def test_edge_case_rows_match_regex_reference_with_empty_training_set(spark):
    tagger = train_tagger(label_by_patterns(make_documents(spark, [])))
    rows = [
        (1, None),
        (2, ""),
        (
            None,
            "😀 a@b.c_d@e.f 1.2.3.4@x.example 256.1.1.1.1 0001.2.3.4 +1 2345 6789 +12345678 ٣.1.1.1",
        ),
        *[
            (
                3,
                "4111 1111 1111 1111, 4111111111111112, 9 4111111111111111, +4111-1111-1117",
            )
        ]
        * 2,
        (4, "é a1 " * 200_000 + "10.0.0.1"),
    ]
    actual = summarize_spans(
        find_personal_data(make_documents(spark, rows), tagger), DETECTORS
    )
    assert_same_rows(
        actual.select(*BASE_COLUMNS), (scan_with_regex(*row) for row in rows)
    )
    assert find_personal_data(make_documents(spark, []), tagger).count() == 0
    pathological_docs = make_documents(
        spark, [(1, "a" * 300_000 + " @ " + "1" * 300_000 + ".1.1.1 " + "2" * 300_000)]
    )
    assert collect_sorted_tuples(
        find_personal_data(pathological_docs, tagger), "spans"
    ) == [([],)]
