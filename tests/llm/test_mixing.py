"""Tests for source mixing against a sequential reference scheduler."""

import math
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from roadtally.llm import queries
from roadtally.llm.mixing import (
    mix_documents,
    schedule_sources,
    compute_temperature_weights,
)
from roadtally.llm.pfair import build_fair_schedule
from tests.llm.support import make_documents
from tests.support import get_query_plan, collect_rows, collect_sorted_tuples


def build_reference_schedule(
    weights: dict[str, int], block_counts: dict[str, int]
) -> list[tuple]:
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    served, schedule = Counter(), []
    while True:
        jobs = [
            (math.ceil((served[s] + 1) / share), s, math.floor(served[s] / share))
            for s, share in shares.items()
        ]
        deadline, source, release = min(job for job in jobs if job[2] <= len(schedule))
        if served[source] == block_counts[source]:
            return schedule
        schedule.append((len(schedule), source, served[source], release, deadline))
        served[source] += 1
        assert all(
            abs(served[s] - share * len(schedule)) < 1 for s, share in shares.items()
        )


def test_schedule_is_earliest_deadline_first_across_spans(spark):
    weights = {"": 1, "books": 3, "code": 2, "web": 13, "wiki": 1}
    sizes = {None: 41, "books": 99, "code": 80, "web": 900}
    rows = [
        (doc_id, None, None, source)
        for source, size in sizes.items()
        for doc_id in range(size)
    ]
    docs = make_documents(
        spark, [*rows, *[(None, None, None, "wiki")] * 50, (1, None, None, "unlisted")]
    )
    schedule_df = schedule_sources(
        docs, weights | {"absent": 5, "unlisted": 0}, block_size=2, span_slots=40
    )
    assert "Python" not in get_query_plan(schedule_df)
    actual = collect_rows(schedule_df)
    mixed = {
        (r["slot"], r["source"], r["block"], r["release"], r["deadline"])
        for r in actual
        if r["in_mixture"]
    }
    assert sorted(mixed) == build_reference_schedule(
        weights, {"": 21, "books": 50, "code": 40, "web": 450, "wiki": 25}
    )
    assert len(actual) == len({row["position"] for row in actual}) == len(rows) + 51
    assert [row["source"] for row in actual if row["position"] is None] == ["unlisted"]


@pytest.mark.parametrize(
    "quotas",
    [
        [7],
        [10**17 + 3, 3 * 10**16, 10**13, 1],
        [3**power + 1 for power in range(9)] * 3,
    ],
)
def test_nested_spans_match_reference_schedule(spark, quotas):
    weights = dict(enumerate(quotas))
    expected = build_reference_schedule(weights, dict.fromkeys(weights, 500))
    actual = build_fair_schedule(spark, quotas, len(expected), span_slots=23)
    assert (
        collect_sorted_tuples(actual, "slot", "lane", "block", "release", "deadline")
        == expected
    )


def test_all_sources_track_target_share_including_tiny_ones(spark):
    sizes = {"hot": 12_007, "mild": 7_993, "rare": 11, "tiny": 2}
    weights = {"hot": 9_000 + math.pi, "mild": 7_993.0, "rare": 10.5, "tiny": 2.0}
    rows = [
        (doc_id, None, None, source)
        for source, size in sizes.items()
        for doc_id in range(size)
    ]
    actual = collect_sorted_tuples(
        schedule_sources(make_documents(spark, rows), weights),
        "position",
        "source",
        "in_mixture",
    )
    assert [position for position, *_ in actual] == list(range(len(rows)))
    served = Counter()
    total_weight = sum(weights.values())
    for prefix_length, source in enumerate(
        (source for _, source, in_mixture in actual if in_mixture), 1
    ):
        served[source] += 1
        assert all(
            abs(served[s] - weight / total_weight * prefix_length) < 1
            for s, weight in weights.items()
        )
    assert (served["tiny"], served["mild"]) == (2, 7_993)


def test_downsamples_dominant_source_without_dropping_tiny_sources_or_ending_early(
    spark,
):
    sources = ["hot"] * 900 + ["a"] * 50 + ["b"] * 50 + [f"tiny{i}" for i in range(17)]
    docs = make_documents(
        spark, [(doc_id, "text", None, source) for doc_id, source in enumerate(sources)]
    )
    mixed_df = mix_documents(docs, compute_temperature_weights(docs))
    assert mixed_df.columns == docs.columns
    source_order = [row["source"][:4] for row in collect_rows(mixed_df)]
    counts = Counter(source_order)
    assert (
        200 <= counts["hot"] <= 225
        and min(counts["a"], counts["b"]) >= 49
        and counts["tiny"] >= 16
    )
    weights = {
        source: Fraction(weight)
        for source, weight in collect_sorted_tuples(
            compute_temperature_weights(docs), "source", "weight"
        )
    }
    assert source_order == [
        source[:4]
        for _, source, *_ in build_reference_schedule(weights, Counter(sources))
    ]


def test_many_sources_follow_their_weights_regardless_of_size(spark):
    weights = {f"site{i}": 20 + i % 7 for i in range(1100)} | {"bulk": 1, "web": 4000}
    sizes = dict.fromkeys(weights, 1) | {"bulk": 3000, "web": 400}
    rows = [
        (doc_id, None, None, source)
        for source, size in sizes.items()
        for doc_id in range(size)
    ]
    schedule_df = schedule_sources(make_documents(spark, rows), weights, span_slots=512)
    actual = collect_sorted_tuples(
        schedule_df,
        "slot",
        "source",
        "block",
        "release",
        "deadline",
        "weight",
        "in_mixture",
    )
    assert [row[:5] for row in actual if row[6]] == build_reference_schedule(
        weights, sizes
    )
    total_weight = sum(weights.values())
    assert {row[1]: row[5] for row in actual} == pytest.approx(
        {s: weight / total_weight for s, weight in weights.items()}
    )
    surplus = [row[1:3] for row in actual if not row[6]]
    assert [row[0] for row in actual] == list(range(len(rows))) and surplus == sorted(
        surplus
    )


def test_weights_can_apply_to_character_counts(spark):
    rows = [
        (doc_id, None, None, *(("long", 90) if doc_id < 50 else ("short", doc_id % 9)))
        for doc_id in range(2000)
    ]
    mixed_df = mix_documents(
        make_documents(spark, rows),
        {"long": 1, "short": 1},
        size=F.col("n_chars"),
        block_size=100,
    )
    signed_sizes = [
        row["n_chars"] if row["source"] == "long" else -max(row["n_chars"], 1)
        for row in collect_rows(mixed_df)
    ]
    assert (
        signed_sizes.count(90) == 50
        and max(map(abs, accumulate(signed_sizes))) < 100 + 90
    )


def test_every_sample_prefix_is_within_one_document_of_target_share(
    spark, sample, corpus
):
    actual = collect_sorted_tuples(
        queries.source_mixture(spark, sample.tables),
        "position",
        "source",
        "weight",
        "in_mixture",
    )
    weights = {source: weight for _, source, weight, _ in actual}
    served = Counter()
    assert len(actual) == len(corpus)
    for prefix_length, (position, source, _, _) in enumerate(
        (row for row in actual if row[3]), 1
    ):
        served[source] += 1
        assert position == prefix_length - 1 and all(
            abs(served[s] - weight * prefix_length) < 1 for s, weight in weights.items()
        )


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert mix_documents(docs, compute_temperature_weights(docs)).count() == 0
