"""Packing of tokenized documents into fixed-capacity training sequences.

A document is split only if it exceeds the capacity. A cutting-stock problem is solved over the histogram of piece
lengths, and the n-th piece of each length is assigned to the n-th slot of that length in the selected patterns.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.arrays import (
    BATCH_BYTES,
    to_binary_array,
    bounded_batches,
    sizes_to_offsets,
    offsets_to_row_indices,
    offsets_to_positions,
)
from roadtally.llm.cutting_stock import CuttingPlan, plan_patterns
from roadtally.llm.ranking import with_shuffled_rank
from roadtally.llm.tables import store, get_tokenizer_path, sanitize_text
from roadtally.llm.tokens import TextEncoder

CAPACITY = 1024
TOKENIZER = "byte_bpe_50k.json"
_PLACEMENT_COLUMNS = (
    "piece_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer: str | None = None,
    *,
    capacity: int = CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize every row of `docs` (`doc_id`, `text`), append `end_id`, and split every `capacity` tokens.

    `tokenizer` is the path to a `tokenizers` file. Returns `doc_id`, `start` (the piece's token offset in its
    document), `length`, `doc_tokens` and `ids`, encoded as little-endian unsigned 32-bit integers.

    A null or empty text yields only the end id. Rows with a null or duplicate id are tokenized separately.
    Empty input returns no rows.
    """
    # Python workers reuse a broadcast value across tasks, which preserves the encoder's cache.
    encoder_state = docs.sparkSession.sparkContext.broadcast(
        {
            "definition": Path(tokenizer or get_tokenizer_path(TOKENIZER)).read_text(
                encoding="utf-8"
            )
        }
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in encoder_state.value:
            encoder_state.value["encoder"] = TextEncoder(
                encoder_state.value["definition"]
            )
        for batch in bounded_batches(batches, 2 * BATCH_BYTES):
            ids, offsets = encoder_state.value["encoder"].encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            sizes = np.diff(offsets) + 1
            piece_offsets = sizes_to_offsets(-(-sizes // capacity))
            row_indices = offsets_to_row_indices(piece_offsets)
            starts = offsets_to_positions(piece_offsets) * capacity
            lengths = np.minimum(sizes[row_indices] - starts, capacity)
            columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": starts,
                "length": lengths,
            }
            yield pa.record_batch(
                columns
                | {
                    "doc_tokens": sizes[row_indices],
                    "ids": to_binary_array(ids, sizes_to_offsets(lengths)),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int = CAPACITY, seed: int = 0
) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length` and any other columns) a `sequence_id` and an `offset` within it.

    Sequences are numbered from 0 and filled without gaps; existing columns with these names are overwritten. `seed`
    shuffles pieces of equal length among their slots. Duplicates are placed separately; empty input returns no rows.
    Only the length histogram (at most `capacity` rows) is collected to the driver.
    """
    stored_pieces = store(
        pieces.select("doc_id", "start", "length", F.struct("*").alias("piece"))
    )
    histogram = dict(
        stored_pieces.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece's length must lie between 1 and {capacity}")
    lengths, demand = np.array(sorted(histogram.items()), np.int64).reshape(-1, 2).T
    placements = pieces.sparkSession.createDataFrame(
        _places(lengths, plan_patterns(lengths, demand, capacity))
    )

    ranked = with_shuffled_rank(stored_pieces, "length", ["doc_id", "start"], seed)
    join_condition = F.expr(
        "length = piece_length AND first_rank <= rank AND rank < end_rank"
    )
    # There are at most a few patterns per length, so the broadcast size is bounded by the capacity.
    placed = ranked.join(F.broadcast(placements), join_condition)
    piece = F.col("piece").withField(
        "sequence_id", F.expr("first_sequence + (rank - first_rank) div per_sequence")
    )
    piece = piece.withField(
        "offset", F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    )
    return placed.select(piece.alias("piece")).select("piece.*")


def assemble_sequences(packed: DataFrame, *, capacity: int = CAPACITY) -> DataFrame:
    """Return one row per sequence: `sequence_id`, zero-padded `ids`, and its pieces' `doc_ids` and `lengths`."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        F.rpad(ids, 4 * capacity, F.lit(b"\0")).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _places(lengths: np.ndarray, plan: CuttingPlan) -> pa.Table:
    """Build the placement table: the rank range, first sequence and first offset for each pattern and piece length."""
    rows = []
    next_rank = np.zeros(len(lengths), np.int64)
    for pattern, n_sequences, first_sequence in zip(
        plan.patterns, plan.uses, sizes_to_offsets(plan.uses)
    ):
        offset = 0
        for index in np.flatnonzero(pattern)[::-1]:
            end_rank = next_rank[index] + n_sequences * pattern[index]
            rows.append(
                (
                    lengths[index],
                    next_rank[index],
                    end_rank,
                    pattern[index],
                    first_sequence,
                    offset,
                )
            )
            next_rank[index], offset = (
                end_rank,
                offset + pattern[index] * lengths[index],
            )
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )
