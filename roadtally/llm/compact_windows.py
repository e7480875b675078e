"""Compact windows (Peng, Wang and Deng, 2023), which group the subsequences of a text that share a min-hash.

The minimum hash of a range is the min-hash of every subsequence in the range that contains it. It is the root of
the range's Cartesian tree, with the ranges on either side as subtrees. Only subtrees spanning at least `width`
tokens can contain a subsequence of that width, so n tokens yield about 2n / width windows, which represent all
of their n^2 / 2 subsequences.
"""

from typing import NamedTuple

import numpy as np

from roadtally.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    offsets_to_positions,
    run_offsets,
)

# Multiplicative hashing maps positions to 32 bits. The multiplier is odd, so its modular inverse recovers them.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_KEYS_IN_CACHE = 2**15


class Windows(NamedTuple):
    """Compact windows: tokens `i` to `j` have their min-hash at `centre` if `left <= i <= centre <= j < right`."""

    left: np.ndarray
    centre: np.ndarray
    right: np.ndarray

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's half-open range of start positions for subsequences of exactly `width` tokens."""
        return (
            np.maximum(self.left, self.centre - width + 1),
            np.minimum(self.centre, self.right - width) + 1,
        )


def build_compact_windows(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray, width: int
) -> Windows:
    """Build the windows for all ranges `[left[i], right[i])`, traversing their Cartesian trees level by level.

    Ties between equal hashes are broken by hashed position, which keeps the tree shallow for repetitive text.
    """
    keys = hashes.astype("<u8")
    np.multiply(
        np.arange(len(keys), dtype=np.uint32),
        np.uint32(_HASH_MULTIPLIER),
        out=keys.view("<u4")[::2],
    )
    stride = 1 << width.bit_length() - 1
    _apply_sliding_min(keys, stride)

    levels = [np.zeros((3, 0), np.int64)]
    while (is_wide_enough := right - left >= width).any():
        left = left[is_wide_enough]
        right = right[is_wide_enough]
        # Each key now holds the minimum over one stride, so a range minimum query only reads a few covering strides.
        offsets = sizes_to_offsets(-((left - right) // stride))
        range_indices = offsets_to_row_indices(offsets)
        stride_starts = np.minimum(
            left[range_indices] + offsets_to_positions(offsets) * stride,
            right[range_indices] - stride,
        )
        centre = np.minimum.reduceat(keys[stride_starts], offsets[:-1]).astype(
            np.uint32
        ) * np.uint32(_HASH_MULTIPLIER_INVERSE)
        levels.append(np.stack([left, centre, right]))
        left = np.concatenate([left, centre + 1])
        right = np.concatenate([centre, right])
    return Windows(*np.concatenate(levels, axis=1))


class MergedIntervals(NamedTuple):
    """Half-open intervals `[start, end)`.

    `of_interval` maps each input interval to the index of the merged interval containing its start, or -1.
    """

    start: np.ndarray
    end: np.ndarray
    of_interval: np.ndarray


def merge_intervals(
    groups: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    min_depth: int,
    min_peak: int,
) -> MergedIntervals:
    """Find each group's maximal intervals whose overlap depth stays at least `min_depth` and reaches `min_peak`."""
    positions = np.concatenate([starts, ends])
    deltas = np.repeat([1, -1], len(starts))
    events = np.tile(np.unique(groups, return_inverse=True)[1], 2) << 32 | positions
    points, point_indices = np.unique(events, return_inverse=True)
    depth = np.cumsum(np.bincount(point_indices, deltas))
    runs = run_offsets(depth >= min_depth)
    is_selected = np.maximum.reduceat(depth, runs[:-1]) >= max(min_depth, min_peak)
    merged_indices = np.where(is_selected, np.cumsum(is_selected) - 1, -1)[
        offsets_to_row_indices(runs)
    ]
    start, end = (
        points[bounds[is_selected]] & 0xFFFFFFFF for bounds in (runs[:-1], runs[1:])
    )
    return MergedIntervals(start, end, merged_indices[point_indices[: len(starts)]])


def _apply_sliding_min(keys: np.ndarray, stride: int) -> None:
    """Replace each key in place with the minimum of the `stride` keys starting at its position.

    `stride` must be a power of two. Trailing keys without a full window are left unchanged.
    """
    for start in range(0, len(keys), _KEYS_IN_CACHE):
        chunk = keys[start : start + _KEYS_IN_CACHE + stride - 1]
        for step in (1 << power for power in range(stride.bit_length() - 1)):
            chunk = np.minimum(chunk[:-step], chunk[step:])
        keys[start : start + len(chunk)] = chunk
