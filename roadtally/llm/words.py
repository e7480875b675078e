"""Vectorised word splitting and hashing for batches of texts.

Words are delimited by ASCII whitespace (space and control characters 9 to 13). Only A to Z are lower-cased.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadtally.llm.arrays import (
    to_utf8_buffer,
    sizes_to_offsets,
    offsets_to_row_indices,
    offsets_to_positions,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB

_CHUNK_BYTES = 8
_CHUNK_MASKS = np.array([256**size - 1 for size in range(_CHUNK_BYTES + 1)], np.uint64)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat array of the lower-cased words in all texts, and per-text offsets into it."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    return (
        tokens.filter(is_word).dictionary_encode(),
        sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `split_words`, but return a 64-bit hash for each word.

    Words are never materialised as strings. A word's hash is the sum of the hashes of its 8-byte chunks, each mixed
    with the number of bytes remaining.
    """
    data, offsets = to_utf8_buffer(pc.ascii_lower(texts))
    starts, ends = _find_flat_word_bounds(data, offsets)
    padded = np.append(data, np.zeros(_CHUNK_BYTES, np.uint8))
    chunk_view = np.ndarray(len(data), "<u8", padded, strides=1)

    def hash_chunks(
        chunk_starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        chunks = chunk_view[chunk_starts]
        chunks &= _CHUNK_MASKS.take(remaining_bytes, mode="clip")
        chunks += remaining_bytes.view(np.uint64) * np.uint64(_GOLDEN)
        return rehash(chunks)

    sizes = ends - starts
    hashes = hash_chunks(starts, sizes)
    long_words = np.flatnonzero(sizes > _CHUNK_BYTES)
    tail_offsets = sizes_to_offsets((sizes[long_words] - 1) // _CHUNK_BYTES)
    word_indices = long_words[offsets_to_row_indices(tail_offsets)]
    byte_offsets = (offsets_to_positions(tail_offsets) + 1) * _CHUNK_BYTES
    hashes[long_words] += np.add.reduceat(
        hash_chunks(
            starts[word_indices] + byte_offsets, sizes[word_indices] - byte_offsets
        ),
        tail_offsets[:-1],
    )
    return hashes, np.searchsorted(starts, offsets)


def find_word_bounds(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each `split_words` word within its text, in code points."""
    data, offsets = to_utf8_buffer(texts)
    is_lead_byte = (data & 0xC0) != 0x80
    text_starts = offsets - np.searchsorted(np.flatnonzero(~is_lead_byte), offsets)
    starts, ends = _find_flat_word_bounds(data[is_lead_byte], text_starts)
    base_offsets = np.repeat(
        text_starts[:-1], np.diff(np.searchsorted(starts, text_starts))
    )
    return starts - base_offsets, ends - base_offsets


def rehash(hashes: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply SplitMix64 mixing. Each seed gives a different pseudo-random permutation of the 64-bit values."""
    mixed = hashes + np.uint64(_GOLDEN * (seed + 1) % 2**64)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(
    hashes: np.ndarray, offsets: Sequence[int], seed: int = 0
) -> np.ndarray:
    """For each position, combine the hashes at the given relative offsets. Values past the end count as zero."""
    multiplier = np.uint64((_MIX_1 + 8 * seed * _GOLDEN) % 2**64)
    combined = np.zeros_like(hashes)
    for offset in offsets:
        shifted = hashes[offset:]
        combined *= multiplier
        combined[: len(shifted)] += shifted
    return rehash(combined, seed)


def _find_flat_word_bounds(
    characters: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words in a buffer of concatenated texts."""
    in_word = (characters != 0x20) & ((characters < 0x09) | (characters > 0x0D))
    is_continuation = np.zeros(len(characters) + 1, bool)
    np.logical_and(in_word[1:], in_word[:-1], out=is_continuation[1:-1])
    is_continuation[text_starts] = False
    return (
        np.flatnonzero(in_word > is_continuation[:-1]),
        np.flatnonzero(in_word > is_continuation[1:]) + 1,
    )
