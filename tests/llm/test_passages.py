"""Tests for substring deduplication, using injected duplicates and a brute-force reference."""

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from roadtally.llm import passages as operator
from roadtally.llm import queries
from roadtally.llm.compact_windows import build_compact_windows
from roadtally.llm.passages import remove_passages, find_repeated_passages
from roadtally.llm.words import WORD_PATTERN
from tests.llm.support import (
    make_documents,
    mutate_words,
    lowered_words,
    generate_words,
    get_shingles,
)
from tests.support import collect_rows, collect_sorted_tuples


def find_exact_repeats(texts: dict[int, str], width: int = 50) -> set[tuple[int, int]]:
    """Return (doc_id, start offset) for each word in a `width`-word n-gram that also occurs in a lower-ID document."""
    first_doc_by_ngram, repeated = {}, set()
    for doc_id, text in sorted(texts.items()):
        words, starts = lowered_words(text), [
            word.start() for word in re.finditer(WORD_PATTERN, text or "")
        ]
        for i in range(len(words) - width + 1):
            if (
                first_doc_by_ngram.setdefault(" ".join(words[i : i + width]), doc_id)
                < doc_id
            ):
                repeated.update((doc_id, start) for start in starts[i : i + width])
    return repeated


@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 9))
def test_each_long_subsequence_maps_to_exactly_one_window_with_its_minimum(
    values, width
):
    hashes = np.array(values, np.uint64) << np.uint64(40)
    windows = list(
        zip(
            *build_compact_windows(
                hashes, np.array([0]), np.array([len(values)]), width
            )
        )
    )
    for first in range(len(values)):
        for last in range(first + width - 1, len(values)):
            centres = [
                centre
                for left, centre, right in windows
                if left <= first <= centre <= last < right
            ]
            assert [values[centre] for centre in centres] == [
                min(values[first : last + 1])
            ]


def test_compact_windows_match_sliding_window_minima_on_long_text():
    hashes = np.random.default_rng(0).integers(
        2**32, size=100_000, dtype=np.uint64
    ) << np.uint64(32)
    windows = build_compact_windows(hashes, np.array([0]), np.array([len(hashes)]), 46)
    starts, ends = windows.starts(46)
    order = np.argsort(starts)
    minima = np.repeat(hashes[windows.centre][order], (ends - starts)[order])
    assert np.array_equal(
        minima, np.lib.stride_tricks.sliding_window_view(hashes, 46).min(axis=1)
    )


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    quote = generate_words("quote", 50)
    essay = generate_words("essay", 300)
    book = generate_words("book", 60_000)
    words_by_doc = {
        0: quote[:42] + generate_words(0, 40),
        1: generate_words(1, 30) + quote + essay + generate_words(-1, 5),
        2: ["😀", *quote, "end"],
        3: ["start", *mutate_words(essay, 60, 120, 180, 240), "end"],
        4: generate_words(4, 20) + essay[:30] + generate_words(-4, 20),
        5: generate_words(5, 60) * 2,
        6: book,
        7: book,
        8: ["echo"] * 5000,
        9: ["before", *["echo"] * 70],
    }
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()} | {
        10: None,
        11: "",
    }
    docs = make_documents(
        spark, [*texts.items(), (2, texts[2]), (2, "lesser text"), (None, texts[1])]
    )
    passages = find_repeated_passages(docs, block_bytes=100_000)
    expected_changes = {2: "😀  end", 3: "start  end", 7: "", 9: "before "}
    assert (
        dict(collect_sorted_tuples(remove_passages(docs, passages), "doc_id", "text"))
        == texts | expected_changes
    )

    doc_shingles = get_shingles(words_by_doc[3][1:-1], 5)
    source_shingles = get_shingles(essay, 5)
    near_duplicates = collect_sorted_tuples(
        passages.filter("doc_id = 3"), "source_id", "n_words", "similarity"
    )
    assert near_duplicates == [
        (
            1,
            300,
            len(doc_shingles & source_shingles) / len(doc_shingles | source_shingles),
        )
    ]


def test_finds_near_duplicates_despite_earlier_fragments_and_low_similarity_variants(
    spark,
):
    # The passages and their variants are synthetic.
    passages = []
    for case in range(24):
        passage = generate_words(f"passage {case}", 80)
        fragments = [passage[:42], passage[20:62], passage[38:]]
        variants = [
            [
                f"{word}v{version}" if i % 26 == 13 else word
                for i, word in enumerate(passage)
            ]
            for version in range(case)
        ]
        passages += [
            *(variants if case % 2 else fragments),
            passage,
            passage,
            mutate_words(passage, 40),
        ]
    contexts = {
        doc_id: (
            generate_words(f"head {doc_id}", 30),
            generate_words(f"tail {doc_id}", 30),
        )
        for doc_id in range(len(passages))
    }
    docs = make_documents(
        spark,
        [
            (i, " ".join(prefix + passages[i] + suffix))
            for i, (prefix, suffix) in contexts.items()
        ],
    )

    shingles = [get_shingles(words, 5) for words in passages]
    expected = []
    for doc_id, doc_shingles in enumerate(shingles):
        similarities = enumerate(
            len(doc_shingles & other) / len(doc_shingles | other)
            for other in shingles[:doc_id]
        )
        expected += [
            (doc_id, source_id, 80, similarity)
            for source_id, similarity in similarities
            if similarity >= 0.8
        ][:1]
    multi_tile_rows, single_tile_rows = (
        collect_sorted_tuples(
            find_repeated_passages(docs, block_bytes=size),
            "doc_id",
            "source_id",
            "n_words",
            "similarity",
        )
        for size in (40_000, 4_000_000)
    )
    assert len(expected) == 48 and not set(expected) - set(multi_tile_rows)
    assert (
        multi_tile_rows == single_tile_rows
        and min(similarity for *_, similarity in single_tile_rows) >= 0.8
    )


def test_shared_boilerplate_does_not_trigger_unrelated_comparisons(spark, monkeypatch):
    # Synthetic pairs of loosely similar texts that all end with the same footer.
    texts = []
    for case in range(60):
        body = generate_words(f"body {case}", 130)
        texts += [
            body + generate_words("footer", 30),
            mutate_words(body, 12, 25, 50, 75) + generate_words("footer", 30),
        ]
    source_count = spark.sparkContext.accumulator(0)
    original_from_all_holders = operator._from_all_holders

    class CountingSearch(operator._Search):
        def compare(self, query_rows, sources):
            source_count.add(len(sources))
            return super().compare(query_rows, sources)

    def run_with_counting_search(segments, matches, search, *sizes):
        return original_from_all_holders(
            segments, matches, CountingSearch(**vars(search)), *sizes
        )

    monkeypatch.setattr(operator, "_from_all_holders", run_with_counting_search)
    actual = find_repeated_passages(
        make_documents(spark, list(enumerate(map(" ".join, texts)))), block_bytes=40_000
    )
    assert {(doc_id, doc_id - 1) for doc_id in range(1, len(texts), 2)} == set(
        collect_sorted_tuples(actual, "doc_id", "source_id")
    )
    assert 0 < source_count.value <= len(texts)


def test_tile_batches_are_size_bounded_and_cover_each_pair_in_a_group_once(spark):
    df = spark.range(40).selectExpr(
        "id % 2 AS group", "id AS doc_id", "0L AS start", "repeat('x', 100) AS text"
    )
    pairs, batch_sizes = [], []
    for batch in operator._assign_tiles(df, df, tile_bytes=400, wave_bytes=10_000):
        query_rows, source_rows = (
            collect_sorted_tuples(side, "tile", "row.doc_id") for side in batch
        )
        pairs += [
            (query_id, source_id)
            for tile, query_id in query_rows
            for source_tile, source_id in source_rows
            if tile == source_tile
        ]
        batch_sizes.append(100 * len(query_rows + source_rows))
    assert sorted(pairs) == [
        (query_id, source_id)
        for query_id in range(40)
        for source_id in range(query_id % 2, 40, 2)
    ]
    assert len(batch_sizes) == 4 and max(batch_sizes) <= 20_000


def test_pruning_keeps_every_source_that_matches_an_unresolved_word():
    rng, match_count = np.random.default_rng(0), 0
    for case in range(300):
        search = operator._Search(
            int(rng.integers(2, 25)), 2, rng.choice([0.5, 0.8, 1]), 8, 4
        )
        base = np.repeat(
            rng.integers((8, 60, 10**6)[case % 3], size=80),
            rng.integers(1, 2 + case % 2 * 5, 80),
        )[:80]
        variants = (
            np.where(rng.random(80) < 0.1, rng.integers(10**6, size=80), base)
            for _ in range(7)
        )
        variants = (
            np.roll(variant, rng.choice([0, 30]))[rng.random(80) < 0.95]
            for variant in variants
        )
        query, *sources = (variant.astype(np.uint64) for variant in variants)
        is_unresolved = rng.random(len(query) + 1) < 0.05
        in_sources = np.isin(query, np.concatenate(sources))
        requirements = search._needs(
            query, (query % 4).astype(np.int8), in_sources, is_unresolved
        )
        candidates = search._promising(
            query,
            is_unresolved,
            operator._ShingleIndex(sources),
            np.arange(len(sources)),
        )
        for source_index, source in enumerate(sources):
            for start, end, _ in search._similar_parts(query, source):
                if is_unresolved[span := slice(start, end + 1)].any():
                    match_count += 1
                    assert np.array_equal(
                        operator._boundaries_to_mask(
                            requirements["open"], len(is_unresolved)
                        )[span],
                        is_unresolved[span],
                    )
                    assert np.isin(requirements["keys"], source.view(np.int64)).any()
                    assert any(
                        index == source_index and low <= start and end <= high
                        for index, low, high in candidates
                    )
    assert match_count > 500


def test_removes_all_exact_repeats_in_sample_with_limited_extra_removal(
    spark, sample, corpus
):
    texts = {doc["doc_id"]: doc["text"] for doc in corpus}
    removed = {
        (row["doc_id"], word.start())
        for row in collect_rows(queries.deduplicated_passages(spark, sample.tables))
        for start, end in re.findall(r"(\d+):(\d+)", row["removed_spans"])
        for word in re.compile(WORD_PATTERN).finditer(
            texts[row["doc_id"]], int(start), int(end)
        )
    }
    repeated = find_exact_repeats(texts)
    assert repeated and repeated <= removed and len(removed) < 1.4 * len(repeated)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert remove_passages(docs, find_repeated_passages(docs)).count() == 0
