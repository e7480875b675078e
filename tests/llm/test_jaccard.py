"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from roadtally.llm import queries
from roadtally.llm.jaccard import (
    choose_required_matches,
    drop_near_duplicates,
    find_similarity_classes,
)
from tests.llm.support import (
    make_documents,
    mutate_words,
    lowered_words,
    generate_words,
    get_shingles,
)
from tests.support import collect_sorted_tuples


def brute_force_clusters(
    texts: dict[int, str | None], width: int, threshold_pct: int
) -> list[tuple]:
    shingles = {
        doc_id: get_shingles(lowered_words(text), width)
        for doc_id, text in texts.items()
    }
    clusters, link_counts = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for (a, small), (b, large) in itertools.combinations(
        sorted(shingles.items(), key=lambda item: len(item[1])), 2
    ):
        if small and 100 * len(small) >= threshold_pct * len(large):
            overlap = len(small & large)
            if 100 * overlap >= threshold_pct * (len(small) + len(large) - overlap):
                link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
                clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(clusters[doc_id]), link_counts[doc_id])
        for doc_id in sorted(shingles)
    ]


def test_sample_matches_brute_force(spark, sample, corpus):
    expected = brute_force_clusters(
        {doc["doc_id"]: doc["text"] for doc in corpus}, 4, 85
    )
    assert (
        collect_sorted_tuples(queries.near_duplicate_classes(spark, sample.tables))
        == expected
    )


def test_skew_chains_and_edge_cases_match_brute_force_across_tiles(spark):
    rng = random.Random(0)
    base = generate_words("base", 120)
    chain_words = generate_words("ribbon", 400)
    long_doc = generate_words("book", 50_000)
    word_lists = [
        mutate_words(base, *rng.sample(range(120), rng.randint(0, 4)))
        for _ in range(150)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 7)]
    word_lists += [
        long_doc,
        mutate_words(long_doc, 9, 999),
        generate_words("tie", 23),
        generate_words("tie", 20),
        generate_words("tie", 17),
    ]
    all_texts = [
        *map(" ".join, word_lists),
        None,
        "",
        " \n",
        "A b",
        "a  B",
        "a b c",
        "É",
        "é",
        "x x x x",
        "x x x x x x",
    ]
    texts = dict(zip(rng.sample(range(-50, 5000), len(all_texts)), all_texts))
    first = next(iter(texts.items()))
    docs = make_documents(
        spark, [*texts.items(), first, (first[0], ""), (None, first[1])]
    )
    actual = find_similarity_classes(
        docs, shingle_words=4, threshold=0.85, cell_sets=20, block_bytes=50_000
    )
    assert collect_sorted_tuples(actual) == brute_force_clusters(texts, 4, 85)


def test_frequent_template_is_joined_once_and_counts_all_links(spark):
    def make_templated_docs(seed: str, length: int, ids: range):
        text = F.concat_ws(
            " ",
            *(F.lit(word) for word in generate_words(seed, length)),
            "id",
            F.lit("yours very truly"),
        )
        return spark.range(ids.start, ids.stop).select(
            F.col("id").alias("doc_id"), text.alias("text")
        )

    # The ID changes four shingles, so the long documents meet the similarity threshold and the short ones do not.
    docs = make_templated_docs("long", 60, range(50_000)).union(
        make_templated_docs("short", 40, range(50_000, 50_003))
    )
    actual = (
        find_similarity_classes(docs, shingle_words=4, threshold=0.85)
        .groupBy("component_id", "n_links")
        .count()
    )
    assert collect_sorted_tuples(actual) == [
        (0, 49_999, 50_000),
        (50_000, 0, 1),
        (50_001, 0, 1),
        (50_002, 0, 1),
    ]


def test_extends_prefixes_only_while_posting_lists_are_short():
    assert choose_required_matches(np.array([3] * 100), 16, 8) == 8
    assert choose_required_matches(np.array([3] * 18 + [10**6] * 82), 16, 8) == 3
    assert choose_required_matches(np.array([3] * 16 + [10**6] * 84), 16, 8) == 1
    assert choose_required_matches(np.array([5]), 1, 8) == 1


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
