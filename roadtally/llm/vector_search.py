"""Exact top-k search by inner product over a vector-approximation file (Weber, Schek and Blott, 1998).

Each vector is quantised to a grid cell, using one byte per dimension. Scanning only the cells gives lower and
upper bounds on each score. Exact vectors are then read in descending order of score upper bound (the equivalent
of the distance lower bound) until the k-th best exact score beats the next bound.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.llm.arrays import (
    to_binary_array,
    to_utf8_buffer,
    sizes_to_offsets,
    offsets_to_row_indices,
    offsets_to_positions,
)
from roadtally.llm.blocks import choose_block_count
from roadtally.llm.tables import sample_rows, store
from roadtally.operators.lookup import salted_join

CELLS_PER_DIMENSION = 256
TILE_BYTES = 2**20

_QUERY_BATCH_SIZE = 64
_DEPTH_GROWTH_FACTOR = 16
_ROUNDING_TOLERANCE = 1e-12
_LONG_LIMIT = 2.0**63


@dataclass(frozen=True)
class VectorIndex:
    """A vector-approximation index.

    `rows` is a materialised table of `vec_id`, `cells`, `reach`, `digest` and `vector`; the scan never reads `vector`.
    `edges[d]` holds the inner cell boundaries of dimension d. The outer cells are clipped to each vector's `reach`
    (its largest absolute component), so an outlier only loosens its own bounds.
    """

    rows: DataFrame
    size: int
    edges: np.ndarray


def to_fixed_point(embedding: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any is null, is not finite or overflows 64 bits."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    return F.when(
        F.forall(scaled, lambda x: F.abs(x) < _LONG_LIMIT),
        F.transform(scaled, lambda x: F.floor(x)),
    )


def build_vector_index(vectors: DataFrame, *, grid_sample: int = 8192) -> VectorIndex:
    """Build an index over `vectors` (`vec_id`, `vector` of integers).

    Cell boundaries are per-dimension quantiles of a sample of at most `grid_sample` vectors. The sample affects
    how tight the bounds are, but never the results. Rows with a null id, vector or component are dropped, and rows
    are deduplicated by id, keeping the greatest vector. Short vectors are zero-padded.
    """
    deduplicated = store(_deduplicate_vectors(vectors, "vec_id"))
    num_vectors, dimensions = deduplicated.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    presampled = deduplicated.filter(
        F.pmod(F.hash("vec_id"), max(num_vectors, 1)) < 2 * grid_sample
    )
    sample = _to_matrix(
        sample_rows(presampled, grid_sample, "vec_id")
        .toArrow()["vector"]
        .combine_chunks(),
        dimensions,
    )
    edges = np.quantile(
        np.vstack([sample, np.zeros(dimensions)]),
        np.arange(1, CELLS_PER_DIMENSION) / CELLS_PER_DIMENSION,
        axis=0,
    ).T

    @F.arrow_udf("struct<cells: binary, reach: double>")
    def quantise(batch: pa.Array) -> pa.Array:
        matrix = _to_matrix(batch, dimensions)
        cells = np.stack(
            [
                np.searchsorted(*dimension).astype(np.uint8)
                for dimension in zip(edges, matrix.T)
            ],
            axis=1,
        )
        packed = to_binary_array(cells.ravel(), np.arange(len(batch) + 1) * dimensions)
        return pa.StructArray.from_arrays(
            [packed, np.abs(matrix).max(axis=1)], ["cells", "reach"]
        )

    digest = F.unhex(F.sha2(F.col("vector").cast("string"), 256)).alias("digest")
    index_df = deduplicated.withColumn("cell", quantise("vector")).select(
        "vec_id", "cell.*", digest, "vector"
    )
    return VectorIndex(store(index_df), num_vectors, edges)


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, *, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Find the top k vectors by inner product for each query (`query_id`, `vector`), excluding the query's own id.

    Returns `query_id`, `rank` (1-based), `vec_id`, `score` and `read`, the number of exact vectors read for the query.
    Ties are broken by lowest id, and a query with fewer than k candidates returns all of them. Scores that overflow
    are clamped to the 64-bit range. Invalid and duplicate queries are handled as in `build_vector_index`. The result
    is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    # Among duplicate vectors, only the k lowest ids other than the query's own can appear in a result.
    duplicate_rank = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    eligible = index.rows.withColumn("copy_no", duplicate_rank).filter(
        f"copy_no <= {k + 1}"
    )
    cells = store(eligible.select("vec_id", "cells", "reach"))
    num_shards = choose_block_count(cells, index.size * len(index.edges), tile_bytes)
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    pending = store(
        _deduplicate_vectors(queries, "query_id").withColumn(
            "to_beat", F.lit(-math.inf)
        )
    )
    num_pending = pending.count()
    depth = 4 * k
    results = []
    while num_pending or not results:
        num_blocks = max(1, math.ceil(num_pending * 8 * len(index.edges) / tile_bytes))
        candidates = store(
            _rank_candidates_by_bound(
                index.edges, cells, num_shards, pending, num_blocks, k, depth + 1
            )
        )
        scored = _with_scores(
            candidates.filter(f"place <= {depth}"), index.rows, pending
        )
        scored = scored.withColumn(
            "read", F.count("*").over(Window.partitionBy("query_id"))
        )
        top_k = store(
            scored.withColumn("rank", F.row_number().over(score_window)).filter(
                f"rank <= {k}"
            )
        )

        next_candidates = candidates.filter(f"place > {depth}").selectExpr(
            "query_id", "bound", "vec_id AS next_id"
        )
        kth_best = top_k.filter(f"rank = {k}").join(next_candidates, "query_id")
        unresolved = kth_best.filter(
            "bound > score OR bound = score AND next_id < vec_id"
        )
        pending = store(
            pending.join(unresolved, "query_id").selectExpr(
                "query_id", "vector", "double(score) to_beat"
            )
        )
        results.append(top_k.join(pending, "query_id", "left_anti"))
        num_pending = pending.count()
        depth = depth * _DEPTH_GROWTH_FACTOR
    return reduce(DataFrame.union, results).select(
        "query_id", "rank", "vec_id", "score", "read"
    )


def compute_bounding_boxes(
    edges: np.ndarray, cells: np.ndarray, max_abs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centre and half-widths of a box guaranteed to contain each vector."""
    boundaries = np.pad(edges, [(0, 0), (1, 1)], constant_values=(-np.inf, np.inf))
    bounds = (
        boundaries[np.arange(len(edges)), cells.astype(np.intp) + offset]
        for offset in (0, 1)
    )
    low, high = (bound.clip(-max_abs[:, None], max_abs[:, None]) for bound in bounds)
    return (low + high) / 2, (high - low) / 2 + _ROUNDING_TOLERANCE * max_abs[:, None]


def _deduplicate_vectors(df: DataFrame, key: str) -> DataFrame:
    valid_df = df.filter(
        F.col(key).isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    typed_df = valid_df.select(
        F.col(key).cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.groupBy(key).agg(F.max("vector").alias("vector"))


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    offsets = sizes_to_offsets(vectors.value_lengths().to_numpy())
    matrix = np.zeros((len(vectors), dimensions))
    positions = offsets_to_positions(offsets)
    in_bounds = positions < dimensions
    matrix[offsets_to_row_indices(offsets)[in_bounds], positions[in_bounds]] = (
        vectors.flatten().to_numpy()[in_bounds]
    )
    return matrix


def _rank_candidates_by_bound(
    edges: np.ndarray,
    cells: DataFrame,
    num_shards: int,
    queries: DataFrame,
    num_blocks: int,
    k: int,
    depth: int,
) -> DataFrame:
    """Return each query's top `depth` candidates by descending `bound`, with their rank in `place`.

    Every query block is compared with every index shard.
    """

    def hash_bucket(num_buckets: int, key: str) -> Column:
        return F.pmod(F.xxhash64(key), num_buckets).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))

    def scan(shard: pa.Table, block: pa.Table) -> pa.Table:
        empty_columns = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        columns = zip(empty_columns, *_scan_tile(edges, shard, block, k, depth))
        return pa.table(
            list(map(np.concatenate, columns)), ["query_id", "vec_id", "bound"]
        )

    cells = cells.select(
        "*",
        hash_bucket(num_shards, "vec_id").alias("shard"),
        explode_buckets(num_blocks).alias("block"),
    )
    queries = queries.select(
        "*",
        hash_bucket(num_blocks, "query_id").alias("block"),
        explode_buckets(num_shards).alias("shard"),
    )
    tiles = cells.groupBy("block", "shard").cogroup(queries.groupBy("block", "shard"))
    bound_rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("bound"), "vec_id")
    )
    candidates = tiles.applyInArrow(
        scan, "query_id bigint, vec_id bigint, bound double"
    )
    return candidates.withColumn("place", bound_rank).filter(f"place <= {depth}")


def _scan_tile(
    edges: np.ndarray, shard: pa.Table, block: pa.Table, k: int, depth: int
) -> Iterator[tuple]:
    """Yield each query's top `depth` upper bounds in the shard, pruning those below its k-th best lower bound."""
    if not (len(shard) and len(block)):
        return
    vec_ids = shard["vec_id"].to_numpy()
    query_ids = block["query_id"].to_numpy()
    thresholds = block["to_beat"].to_numpy()
    cells = to_utf8_buffer(shard["cells"].combine_chunks())[0].reshape(len(vec_ids), -1)
    centres, half_widths = compute_bounding_boxes(
        edges, cells, shard["reach"].to_numpy()
    )
    queries = _to_matrix(block["vector"].combine_chunks(), len(edges))
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        estimates = queries[batch] @ centres.T
        errors = np.abs(queries[batch]) @ half_widths.T
        for query_id, threshold, estimate, error in zip(
            query_ids[batch], thresholds[batch], estimates, errors
        ):
            not_self = vec_ids != query_id
            upper_bounds = np.floor(estimate + error).clip(-_LONG_LIMIT, _LONG_LIMIT)
            if len(lower_bounds := (estimate - error)[not_self]) >= k:
                threshold = min(
                    max(threshold, np.partition(lower_bounds, -k)[-k]), _LONG_LIMIT
                )
            candidates = np.flatnonzero(not_self & (upper_bounds >= threshold))
            candidates = candidates[
                np.lexsort((vec_ids[candidates], -upper_bounds[candidates]))[:depth]
            ]
            yield np.full(len(candidates), query_id), vec_ids[candidates], upper_bounds[
                candidates
            ]


def _with_scores(
    candidates: DataFrame, vectors: DataFrame, queries: DataFrame
) -> DataFrame:
    pairs = salted_join(candidates, vectors.select("vec_id", "vector"), ["vec_id"])
    pairs = pairs.join(queries.selectExpr("query_id", "vector AS query"), "query_id")

    def inner_product(data_type: str) -> Column:
        def multiply(left: Column, right: Column) -> Column:
            return F.try_multiply(
                F.zeroifnull(left).cast(data_type), F.zeroifnull(right)
            )

        return F.aggregate(
            F.zip_with("query", "vector", multiply), F.lit(0).cast(data_type), F.try_add
        )

    clamped_score = F.greatest(
        F.least(inner_product("double"), F.lit(_LONG_LIMIT)), F.lit(-_LONG_LIMIT)
    ).cast("long")
    return pairs.select(
        "query_id",
        "vec_id",
        F.coalesce(inner_product("long"), clamped_score).alias("score"),
    )
