"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering (Wang, Li and Feng, 2012).

Shingles are sorted by ascending document frequency. If a set of n shingles requires an overlap of t, its first
n - t + m shingles contain the first m that it shares with any similar set. Each set chooses the m with the lowest
estimated cost, and a pair is verified only if its prefix overlap is at least the smaller of the two m values.

Document pairs are never materialized as rows. Documents that differ only in shingles unique to them, such as exact
duplicates or filled-in templates, form an equivalence class that is joined once. Classes are partitioned into cells
of bounded size that co-locate likely matches. Each pair of cells with overlapping prefixes is a unit of work called
a tile, which returns only link counts and a spanning forest of its links. Shingles are compared by 64-bit hash.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.arrays import (
    to_list_array,
    find,
    sizes_to_offsets,
    release_memory,
    row_sums,
)
from roadtally.llm.blocks import (
    BLOCK_BYTES,
    deduplicate_block,
    flatten_list_column,
    assign_blocks,
    route_to_blocks,
    route_to_buckets,
)
from roadtally.llm.tables import deduplicate_by_id, store, sanitize_text
from roadtally.llm.words import combine_hashes, rehash, hash_words
from roadtally.operators.components import find_component_roots, with_component
from roadtally.operators.lookup import LookupTable, salted_join

CELL_SETS = 512
_SHINGLES_PER_SET = 1024
_MATRIX_COLUMNS = 4096
_SET_SCHEMA = """
    doc_id bigint, n_shingles bigint, class_key binary, is_clique boolean,
    matches int, family bigint, prefix_length int, shared array<bigint>
"""


def find_similarity_classes(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    max_matches: int = 8,
    cell_sets: int = CELL_SETS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) by linking those with a shingle Jaccard similarity of at least `threshold`.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the minimum ID in its connected
    component) and `n_links`. `max_matches`, `cell_sets` and `block_bytes` affect only performance, not the result.

    A text with fewer than `shingle_words` words is a single shingle. Null or blank texts have no shingles or links.
    The threshold is inclusive. Rows with a null ID are dropped, and duplicate IDs are resolved by keeping the
    lexicographically greatest text. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and shingle_words > 0 and max_matches > 0):
        raise ValueError(
            "threshold must lie in (0, 1], and shingle_words and max_matches must be positive"
        )
    blocks, n_blocks = assign_blocks(
        docs.select(F.col("doc_id").cast("long"), sanitize_text()).dropna(), block_bytes
    )
    join = _SimilarityJoin(
        shingle_words,
        Fraction(threshold).limit_denominator(10**6),
        max_matches,
        buckets=n_blocks,
    )

    partial_counts = blocks.groupBy("block").applyInArrow(
        lambda block: join.tally(block),
        "bucket int, block int, key array<int>, count array<int>",
    )
    frequencies = partial_counts.groupBy("bucket").applyInArrow(
        _aggregate_key_counts, "block int, key array<bigint>, count array<float>"
    )
    cogrouped = blocks.groupBy("block").cogroup(frequencies.groupBy("block"))
    set_metadata = store(
        cogrouped.applyInArrow(
            lambda block, counts: join.describe(block, counts), _SET_SCHEMA
        )
    )

    members = set_metadata.filter("class_key IS NOT NULL")
    by_class = members.groupBy("class_key", "is_clique", "family", "n_shingles")
    classes = store(
        by_class.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    sets = members.select("doc_id", "n_shingles", "matches", "prefix_length", "shared")
    tiles = _replicate_to_tiles(
        store(sets.join(_assign_cells(classes, cell_sets), "doc_id"))
    ).groupBy("cell_a", "cell_b")
    tile_links = store(
        tiles.applyInArrow(
            lambda tile: join.link(tile), "doc_id bigint, root bigint, links bigint"
        )
    )

    components = with_component(
        classes,
        "doc_id",
        tile_links.selectExpr("doc_id AS a", "root AS b"),
        "component_id",
    )
    components = components.join(
        tile_links.groupBy("doc_id").agg(F.sum("links").alias("links")),
        "doc_id",
        "left",
    )
    n_links_expr = "coalesce(links, 0) + IF(is_clique, copies - 1, 0) AS n_links"
    class_results = components.selectExpr("class_key", "component_id", n_links_expr)
    member_results = salted_join(
        members.select("doc_id", "n_shingles", "class_key"),
        class_results,
        ["class_key"],
    )
    singletons = set_metadata.filter("class_key IS NULL").selectExpr(
        "doc_id", "n_shingles", "0L AS n_links"
    )
    return singletons.unionByName(member_results, allowMissingColumns=True).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_links > 0, component_id, doc_id) AS component_id",
        "n_links",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the minimum ID in each component from `find_similarity_classes`, with all its columns.

    Only one row is kept per ID. Rows with a null ID and texts without words are never treated as duplicates.
    """
    representative_ids = store(
        find_similarity_classes(docs, **options)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    deduplicated = (
        deduplicate_by_id(docs)
        .join(representative_ids, "doc_id", "left_semi")
        .select("row.*")
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def choose_required_matches(
    other_doc_counts: np.ndarray, min_prefix_length: int, max_matches: int
) -> int:
    """Choose the required number of prefix matches that minimizes a set's estimated join cost.

    `other_doc_counts` holds the number of other sets containing each of its shingles, in ascending order.

    Each additional match scans one more posting list but prunes candidates, each of which takes a pass over the set
    to verify. A candidate appears in m of the prefix's posting lists, and thus in at least m - j after excluding the
    j longest. The tightest of the resulting bounds is used as the estimated candidate count.
    """
    scan_costs = np.cumsum(
        other_doc_counts[: min_prefix_length + max_matches - 1], dtype=float
    )[min_prefix_length - 1 :]
    estimated_candidates = np.minimum.accumulate(
        scan_costs / np.arange(1, len(scan_costs) + 1)
    )
    return int(np.argmin(scan_costs + len(other_doc_counts) * estimated_candidates)) + 1


@dataclass(frozen=True)
class _SimilarityJoin:
    """Executor-side steps of the similarity join."""

    shingle_words: int
    threshold: Fraction
    max_matches: int
    buckets: int

    def tally(self, block: pa.Table) -> pa.Table:
        """Compute each shingle's document frequency within a block."""
        shingles, _ = self._sets(deduplicate_block(block)["text"])
        keys, counts = np.unique(self._count_keys(shingles), return_counts=True)
        return route_to_buckets(
            block, keys >> 32, key=keys.astype(np.int32), count=counts.astype(np.int32)
        )

    def describe(self, block: pa.Table, frequencies: pa.Table) -> pa.Table:
        """Compute each document's set size, plus join metadata if enough of its shingles occur in other documents.

        The metadata includes the `shared` shingles by ascending frequency, how many of them are in the prefix, and
        `family`: the min-hash of the frequent shingles, likely to be equal for sets that share a frequent shingle.
        Members of a class intersect in exactly their shared shingles, so that overlap determines `is_clique`.
        """
        docs = deduplicate_block(block)
        shingles, offsets = self._sets(docs["text"])
        key_indices = find(
            self._count_keys(shingles), flatten_list_column(frequencies, "key")
        )
        other_doc_counts = np.append(
            flatten_list_column(frequencies, "count") - 1, np.float32(0)
        )[key_indices]
        sizes = np.diff(offsets)
        n_shared = row_sums(other_doc_counts > 0, offsets)
        is_candidate = (sizes > 0) & self._reaches_threshold(n_shared, sizes)

        class_keys = [None] * len(docs)
        shared = [np.zeros(0, np.uint64)]
        matches, prefix_lengths = np.zeros((2, len(docs)), np.int32)
        families = np.zeros(len(docs), np.uint64)
        for row in np.flatnonzero(is_candidate):
            doc_slice = slice(offsets[row], offsets[row + 1])
            order = np.argsort(other_doc_counts[doc_slice], kind="stable")
            sorted_shingles = shingles[doc_slice][order]
            n_unshared = sizes[row] - n_shared[row]
            min_prefix_length = len(order) - math.ceil(self.threshold * len(order)) + 1
            matches[row] = choose_required_matches(
                other_doc_counts[doc_slice][order], min_prefix_length, self.max_matches
            )
            prefix_lengths[row] = min_prefix_length + matches[row] - 1 - n_unshared
            families[row] = rehash(sorted_shingles[min_prefix_length - 1 :]).min()
            class_keys[row] = xxhash.xxh3_128_digest(
                sorted_shingles[n_unshared:], seed=int(n_unshared)
            )
            shared.append(sorted_shingles[n_unshared:])
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_shingles": sizes,
                "class_key": pa.array(class_keys, pa.binary()),
                "is_clique": self._reaches_threshold(n_shared, 2 * sizes - n_shared),
                "matches": matches,
                "family": families.view(np.int64),
                "prefix_length": prefix_lengths,
                "shared": to_list_array(
                    np.concatenate(shared).view(np.int64),
                    sizes_to_offsets(n_shared * is_candidate),
                ),
            }
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Return the component root (minimum ID) and linked document count of each set with links in the tile."""
        tile = tile.sort_by("doc_id")
        ids, cells, sizes, matches, copies, prefix_lengths = (
            tile[name].to_numpy()
            for name in (
                "doc_id",
                "cell",
                "n_shingles",
                "matches",
                "copies",
                "prefix_length",
            )
        )
        shared = np.split(
            flatten_list_column(tile, "shared"),
            np.cumsum(pc.list_value_length(tile["shared"]).to_numpy())[:-1],
        )
        prefixes = [
            shingles[:length] for shingles, length in zip(shared, prefix_lengths)
        ]
        left, right = (
            np.flatnonzero(cells == tile[side][0].as_py())
            for side in ("cell_a", "cell_b")
        )

        is_candidate = _count_shared_shingles(
            prefixes, left, right
        ) >= np.minimum.outer(matches[left], matches[right])
        if left[0] == right[0]:
            is_candidate = np.triu(is_candidate, 1)
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left = left[row_mask]
        right = right[column_mask]
        is_candidate = is_candidate[row_mask][:, column_mask]
        overlap = _count_shared_shingles(shared, left, right)
        union = np.add.outer(sizes[left], sizes[right]) - overlap
        left_indices, right_indices = np.nonzero(
            is_candidate & self._reaches_threshold(overlap, union)
        )

        edges = np.stack([left[left_indices], right[right_indices]])
        n_links = np.zeros(len(ids), np.int64)
        np.add.at(n_links, edges.ravel(), copies[edges[::-1].ravel()])
        return pa.table(
            {
                "doc_id": ids,
                "root": ids[find_component_roots(len(ids), edges)],
                "links": n_links,
            }
        ).filter(n_links > 0)

    def _reaches_threshold(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with row offsets."""
        word_hashes, word_offsets = hash_words(texts)
        release_memory()
        word_positions = range(self.shingle_words)
        shingles = combine_hashes(word_hashes, word_positions)
        sets = []
        for start, end in pairwise(word_offsets.tolist()):
            if end - start < self.shingle_words:
                sets.append(combine_hashes(word_hashes[start:end], word_positions)[:1])
            else:
                doc_shingles = np.sort(shingles[start : end - self.shingle_words + 1])
                sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
        return np.concatenate(sets), sizes_to_offsets(
            [len(doc_shingles) for doc_shingles in sets]
        )

    def _count_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Build each shingle's aggregation key from its bucket ID and the low 32 bits of its hash.

        Shingles with colliding keys are counted together, which can only add candidates.
        """
        buckets = (shingles >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)
        return (buckets << np.uint64(32) | shingles & np.uint64(2**32 - 1)).view(
            np.int64
        )


def _aggregate_key_counts(tallies: pa.Table) -> pa.Table:
    """Return the corpus-wide document frequencies of each block's keys, omitting keys found in only one document."""
    keys = flatten_list_column(tallies, "key")
    group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(group_ids, flatten_list_column(tallies, "count"))[group_ids]
    shared_indices = np.flatnonzero(totals > 1)
    full_keys = tallies["bucket"][0].as_py() << 32 | keys[shared_indices].view(
        np.uint32
    ).astype(np.int64)
    return route_to_blocks(
        tallies,
        shared_indices,
        key=full_keys,
        count=totals[shared_indices].astype(np.float32),
    )


def _assign_cells(classes: DataFrame, cell_sets: int) -> DataFrame:
    """Assign each class to a cell, returning `doc_id`, `copies` and `cell`.

    A cell holds up to about `cell_sets` sets from one family, or fewer if the sets are large.
    """
    total_weight = F.sum(
        F.greatest(F.col("n_shingles") / _SHINGLES_PER_SET, F.lit(1.0))
    )
    large_families = (
        classes.groupBy("family")
        .agg(F.ceil(total_weight / cell_sets).alias("parts"))
        .filter("parts > 1")
    )
    cell = F.xxhash64("family", F.pmod(F.xxhash64("doc_id"), "parts")).alias("cell")
    return (
        LookupTable(large_families, ["family"])
        .attach(classes, "left")
        .select("doc_id", "copies", cell)
    )


def _replicate_to_tiles(sets: DataFrame) -> DataFrame:
    """Replicate each set to every tile (`cell_a`, `cell_b`) in which its cell has enough prefix matches."""
    postings = sets.selectExpr(
        "cell", "matches", "explode(slice(shared, 1, prefix_length)) AS shingle"
    )
    inverted_index = store(
        postings.groupBy("shingle", "cell").agg(
            F.min("matches").alias("matches"), F.count("*").alias("n")
        )
    )
    cell_pairs = inverted_index.alias("a").join(inverted_index.alias("b"), "shingle")
    tiles = (
        cell_pairs.filter("a.cell < b.cell OR a.cell = b.cell AND a.n > 1")
        .groupBy(F.col("a.cell").alias("cell_a"), F.col("b.cell").alias("cell_b"))
        .agg(F.expr("count(*) >= min(least(a.matches, b.matches)) AS enough"))
        .filter("enough")
    )
    tile_cells = tiles.selectExpr(
        "cell_a", "cell_b", "explode(array_distinct(array(cell_a, cell_b))) AS cell"
    )
    return tile_cells.join(sets, "cell")


def _count_shared_shingles(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every (left, right) pair of sets by multiplying incidence matrices in chunks."""
    overlaps = np.zeros((len(left), len(right)), np.int64)
    if not overlaps.size:
        return overlaps
    shingles = [
        np.concatenate([sets[index] for index in side]) for side in (left, right)
    ]
    row_indices = [
        np.repeat(np.arange(len(side)), [len(sets[index]) for index in side])
        for side in (left, right)
    ]
    common_shingles = pc.unique(shingles[0][find(*shingles) >= 0])
    column_indices = [find(side, common_shingles) for side in shingles]
    for start in range(0, len(common_shingles), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(common_shingles) - start)
        matrices = [np.zeros((height, width), np.float32) for height in overlaps.shape]
        for matrix, rows, columns in zip(matrices, row_indices, column_indices):
            in_chunk = (columns >= start) & (columns < start + width)
            matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
