"""Tests for exact top-k vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from roadtally.llm import queries
from roadtally.llm.tables import SCHEMAS
from roadtally.llm.vector_search import build_vector_index, search
from tests.llm.support import table
from tests.support import collect_rows, collect_sorted_tuples

COLUMNS = ("query_id", "rank", "vec_id", "score")


def brute_force_top_k(vectors: dict[int, list[int]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        top_ids = sorted(
            vectors.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return rows


def test_edge_case_embeddings_match_brute_force(spark, tmp_path):
    valid_embeddings = dict(
        enumerate(
            np.random.default_rng(0)
            .normal(0, 0.2, (900, 16))
            .astype(np.float32)
            .tolist()
        )
    )
    valid_embeddings |= dict.fromkeys(range(200, 330), valid_embeddings[200]) | {
        400: [0.0] * 16,
        500: [0.5, -0.5],
        7: [],
        9: [1e6] * 16,
    }
    invalid_rows = [
        (1000, None),
        (1100, [1.0, None]),
        (1200, [math.nan]),
        (1300, [-math.inf]),
        (None, [9.0]),
        (0, valid_embeddings[0]),
    ]
    table(
        spark, SCHEMAS["embeddings"], [*valid_embeddings.items(), *invalid_rows]
    ).write.parquet(str(tmp_path / "embeddings.parquet"))
    vectors = {
        vec_id: [math.floor(1024 * x) for x in vector]
        for vec_id, vector in valid_embeddings.items()
    }
    actual = queries.nearest_embeddings(spark, str(tmp_path))
    assert collect_sorted_tuples(actual, *COLUMNS) == brute_force_top_k(
        vectors, range(0, 900, 100), 10
    )
    assert max(row["read"] for row in collect_rows(actual)) <= 40


def test_search_is_exact_when_vectors_share_quantization_cells(spark):
    vectors = dict(
        enumerate((10**6 + np.random.default_rng(1).integers(0, 9, (60, 4))).tolist())
    )
    vectors_df = table(spark, "vec_id bigint, vector array<bigint>", vectors.items())
    queries_df = vectors_df.filter("vec_id < 9").withColumnRenamed("vec_id", "query_id")
    actual = search(
        build_vector_index(vectors_df, grid_sample=0), queries_df, k=2, tile_bytes=100
    )
    assert collect_sorted_tuples(actual, *COLUMNS) == brute_force_top_k(
        vectors, range(9), 2
    )


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(0, [1.0]), (1, [-1.0])], [(0, 1, 1, -(2**20))])]
)
def test_tables_with_fewer_rows_than_k(spark, tmp_path, rows, expected):
    table(spark, SCHEMAS["embeddings"], rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert (
        collect_sorted_tuples(
            queries.nearest_embeddings(spark, str(tmp_path)), *COLUMNS
        )
        == expected
    )
