"""Tests for sequence packing: token ID correctness, sequence validity and padding overhead."""

import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from roadtally.llm import queries
from roadtally.llm.cutting_stock import find_best_patterns, plan_patterns
from roadtally.llm.packing import (
    TOKENIZER,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from roadtally.llm.tables import get_tokenizer_path
from tests.brute_force import group_by
from tests.llm.support import make_documents, generate_words
from tests.support import collect_rows

TRICKY_PARTS = [
    *"ab Z9.,\n\r\t\xa0　\x85\x1cé字😀!",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(TOKENIZER))


def test_knapsack_pricing_matches_brute_force():
    lengths = np.array([3, 4, 7, 10])
    prices = np.array([0.2, -0.1, 0.5, 0.65])
    feasible = np.array(
        [
            counts
            for counts in itertools.product(range(7), repeat=4)
            if counts @ lengths <= 20
        ]
    )
    expected = [(feasible[feasible[:, index] > 0] @ prices).max() for index in range(4)]
    assert find_best_patterns(lengths, prices, 20) @ prices == pytest.approx(expected)


def test_column_generation_is_optimal_on_first_fit_decreasing_worst_case():
    lengths = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 10**9
    plan = plan_patterns(lengths, demand, 100)
    assert plan.uses.sum() == 9 * 10**9
    assert (plan.uses @ plan.patterns == demand).all() and (
        plan.patterns @ lengths <= 100
    ).all()


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**6), min_size=1))
def test_plan_meets_demand_exactly_for_any_histogram(histogram):
    lengths, demand = np.array(sorted(histogram.items())).T
    plan = plan_patterns(lengths, demand, 40)
    assert (
        (plan.uses @ plan.patterns == demand).all()
        and (plan.patterns @ lengths <= 40).all()
        and plan.uses.min() > 0
    )


def test_sample_is_packed_losslessly_with_low_padding(spark, sample, corpus, tokenizer):
    pieces = collect_rows(queries.packed_documents(spark, sample.tables))
    pieces_by_doc = group_by(sorted(pieces, key=lambda piece: piece["start"]), "doc_id")
    for doc, encoding in zip(
        corpus,
        tokenizer.encode_batch([doc["text"] or "" for doc in corpus], False, False),
    ):
        token_ids = np.array([*encoding.ids, 0], "<u4")
        chunks = {
            start: token_ids[start : start + 1024]
            for start in range(0, len(token_ids), 1024)
        }
        actual = [
            (row["start"], row["length"], row["ids_crc32"], row["doc_tokens"])
            for row in pieces_by_doc[doc["doc_id"]]
        ]
        assert actual == [
            (start, len(chunk), zlib.crc32(chunk), len(token_ids))
            for start, chunk in chunks.items()
        ]
    sequences = group_by(
        sorted(pieces, key=lambda piece: piece["offset"]), "sequence_id"
    )
    for sequence_pieces in sequences.values():
        *offsets, total_length = itertools.accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [
            piece["offset"] for piece in sequence_pieces
        ] == offsets and total_length <= 1024
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(piece["length"] for piece in pieces) > 0.99 * 1024 * len(sequences)


def test_edge_case_rows_round_trip_through_sequences(spark, tokenizer):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice over"),
        (3, "twice over"),
        (4, " ".join(generate_words(0, 30_000))),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(make_documents(spark, rows), capacity=50), capacity=50
    )
    actual = []
    for sequence in collect_rows(assemble_sequences(packed_df, capacity=50)):
        *chunks, padding = np.split(
            np.frombuffer(sequence["ids"], "<u4"), np.cumsum(sequence["lengths"])
        )
        assert len(sequence["ids"]) == 200 and not padding.any()
        actual += [
            (str(doc_id), tuple(chunk))
            for doc_id, chunk in zip(sequence["doc_ids"], chunks)
        ]
    encoded = [
        (str(doc_id), [*tokenizer.encode(text or "").ids, 0]) for doc_id, text in rows
    ]
    assert sorted(actual) == sorted(
        (doc_id, chunk)
        for doc_id, token_ids in encoded
        for chunk in itertools.batched(token_ids, 50)
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_pieces(tokenize_and_split(make_documents(spark, []))).count() == 0
