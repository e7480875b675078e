"""Batched token lookups against a corpus-wide table, without exploding to one row per token.

Documents are hash-partitioned into blocks of bounded size. Each block requests its distinct keys once, as one row
of lists per hash bucket. Each bucket returns a response per block, which is cogrouped with that block's texts.
A hot key therefore reaches its bucket at most once per block and does not cause task skew.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.llm.arrays import to_list_array, run_offsets
from roadtally.operators.slices import get_shuffle_partitions

BLOCK_BYTES = 6 * 2**20
_MIN_BLOCK_BYTES = 64 * 2**10


def choose_block_count(
    df: DataFrame, total_bytes: int, block_bytes: int = BLOCK_BYTES
) -> int:
    """Choose enough blocks to fit each in `block_bytes`, and two per shuffle partition unless they would be tiny."""
    blocks_for_parallelism = min(
        2 * get_shuffle_partitions(df.sparkSession), total_bytes // _MIN_BLOCK_BYTES
    )
    return max(1, math.ceil(total_bytes / block_bytes), blocks_for_parallelism)


def choose_bucket_count(
    df: DataFrame, total_bytes: int, block_bytes: int = BLOCK_BYTES
) -> int:
    """Choose the smallest bucket count that bounds bucket size and uses all cores.

    The count is kept low because every block shuffles a row to every bucket.
    """
    return max(
        math.ceil(total_bytes / block_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def estimate_text_bytes(df: DataFrame) -> int:
    """Estimate the total size in bytes of the `doc_id` and `text` columns."""
    return df.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0


def assign_blocks(
    df: DataFrame, block_bytes: int = BLOCK_BYTES, total_bytes: int | None = None
) -> tuple[DataFrame, int]:
    """Assign each (`doc_id`, `text`) row a `block` by hashing its ID. Return the DataFrame and the block count."""
    n_blocks = choose_block_count(
        df, estimate_text_bytes(df) if total_bytes is None else total_bytes, block_bytes
    )
    return (
        df.withColumn("block", F.pmod(F.xxhash64("doc_id"), n_blocks).cast("int")),
        n_blocks,
    )


def deduplicate_block(block: pa.Table) -> pa.RecordBatch:
    """Sort and deduplicate a block by `doc_id`, keeping the row with the lexicographically greatest text."""
    rows = block.sort_by([("doc_id", "ascending"), ("text", "descending")])
    first_indices = run_offsets(rows["doc_id"].to_numpy())[:-1]
    return pa.concat_batches(
        (
            rows if len(first_indices) == len(rows) else rows.take(first_indices)
        ).to_batches()
    )


def _group_by_destination(
    destinations: np.ndarray, columns: dict[str, np.ndarray]
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    destinations = destinations[order].astype(np.int32)
    offsets = run_offsets(destinations)
    return destinations[offsets[:-1]], {
        name: to_list_array(values[order], offsets) for name, values in columns.items()
    }


def route_to_buckets(
    block: pa.Table, buckets: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group a block's lookup requests into one row per bucket: `bucket`, `block` and a list for each column."""
    bucket_ids, list_columns = _group_by_destination(buckets, columns)
    return pa.table(
        {
            "bucket": bucket_ids,
            "block": np.full_like(bucket_ids, block["block"][0].as_py()),
            **list_columns,
        }
    )


def route_to_blocks(
    requests: pa.Table, key_indices: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Group a bucket's responses into one row per `block`. `key_indices` indexes the flattened keys of `requests`."""
    source_blocks = np.repeat(
        requests["block"].to_numpy(), pc.list_value_length(requests["key"]).to_numpy()
    )
    block_ids, list_columns = _group_by_destination(source_blocks[key_indices], columns)
    return pa.table({"block": block_ids, **list_columns})


def flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return pc.list_flatten(table[name]).to_numpy()
