"""Tests for the splitting and ranking utilities shared by several operators."""

import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from roadtally.llm.arrays import bounded_slices
from roadtally.llm.ranking import with_shuffled_rank
from roadtally.llm.words import WORD_PATTERN, split_words, find_word_bounds, hash_words
from tests.llm.support import lowered_words
from tests.support import collect_sorted_tuples


@given(st.lists(st.text("aZÉ字😀 \t\n\x0b\x0c\r\x1c\x85\xa0 \0"), min_size=1))
def test_words_and_bounds_match_regex_reference(texts):
    batch = pa.array(["sliced off", *texts])[1:]
    words, offsets = split_words(batch)
    assert [
        words[start:end].to_pylist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(lowered_words, texts))
    assert list(zip(*find_word_bounds(batch))) == [
        word.span() for text in texts for word in re.finditer(WORD_PATTERN, text)
    ]


@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "A", "É", "\0", " ", "\n", "abcdefgh", "12345678"])
        ).map("".join)
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(["sliced off", *texts])[1:])
    words = [word for text in texts for word in lowered_words(text)]
    assert list(offsets[1:] - offsets[:-1]) == [
        len(lowered_words(text)) for text in texts
    ]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_splits_batches_by_byte_size_without_dropping_text():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 30, "d"])
    assert [
        texts[batch_slice].to_pylist() for batch_slice in bounded_slices(texts, 8)
    ] == [["aaaa", None, "bbbb"], ["c" * 30], ["d"]]


def test_shuffled_ranks_are_contiguous_and_independent_of_partition_count(
    spark, settings
):
    df = spark.range(300).selectExpr("id", "least(id % 7, 2) AS kind")
    ranked = collect_sorted_tuples(
        with_shuffled_rank(df, "kind", ["id"]), "kind", "rank", "id"
    )
    assert [rank for _, rank, _ in ranked] == [*range(43), *range(43), *range(214)]
    settings({"spark.sql.shuffle.partitions": "1"})
    assert (
        collect_sorted_tuples(
            with_shuffled_rank(df, "kind", ["id"]), "kind", "rank", "id"
        )
        == ranked
    )
