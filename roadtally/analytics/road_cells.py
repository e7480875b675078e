"""Extract road centre lines from driven grid cells and classify the cells along them.

The driven area is skeletonized (Guo and Hall, 1989), and each skeleton cell is classified by the branches leaving a
small window around it: one for a dead end, two for a road and more for a junction, regardless of the angle between
roads. Every step is local, so the grid is processed in tiles and per-task load does not grow with traffic volume.
"""

import sys

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.functions.geo import CELL_ID_STRIDE, METRES_PER_DEGREE, cell_indexes

CELLS_PER_DEGREE = 500
CELL_KM = METRES_PER_DEGREE / 1000 / CELLS_PER_DEGREE
TILE_CELLS = 256
# In cells: the window radius, which is also the maximum spur length to prune, and half the maximum road width.
RADIUS, HALF_WIDTH = 3, 7
# A cell's traffic is assigned to a nearby road with this many times its evidence. The first factor applies when the
# road is within the cell's position uncertainty; the second applies anywhere in the window.
LIKELY_FACTOR, OVERWHELMING_FACTOR = 3, 300

_HALO = 4 * RADIUS + 3 * HALF_WIDTH + 2
_CLOCKWISE_OFFSETS = [
    (0, 1),
    (1, 1),
    (1, 0),
    (1, -1),
    (0, -1),
    (-1, -1),
    (-1, 0),
    (-1, 1),
]

# Pickle the NumPy helpers below by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_centre_lines(cells: DataFrame) -> DataFrame:
    """Extract centre lines from each `cell`'s `evidence` and `slack` (position uncertainty, in cells).

    Returns every driven or centre-line cell with its `home`: the nearest centre-line cell, or itself if none is nearby.
    `arms` counts the branches leaving the cell's window, and `length_km` is the line length the cell represents.
    """
    tiled = cells.select("evidence", "slack", *cell_indexes("cell"))
    for axis in "xy":
        tile_bounds = (
            F.floor((F.col(f"cell_{axis}") + offset) / TILE_CELLS)
            for offset in (-_HALO, _HALO)
        )
        tiled = tiled.withColumn(f"tile_{axis}", F.explode(F.sequence(*tile_bounds)))
    schema = "cell bigint, home bigint, arms bigint, length_km double"
    return tiled.groupBy("tile_x", "tile_y").applyInArrow(_extract_tile_lines, schema)


def _extract_tile_lines(tile: tuple, cells: pa.Table) -> pa.Table:
    west, south = (index.as_py() * TILE_CELLS - _HALO for index in tile)
    driven_idx = cells["cell_x"].to_numpy() - west, cells["cell_y"].to_numpy() - south
    evidence = np.zeros((TILE_CELLS + 2 * _HALO,) * 2)
    evidence[driven_idx] = cells["evidence"].to_numpy()
    within_slack = (
        _build_distance_kernel(RADIUS) <= cells["slack"].to_numpy()[:, None, None]
    )
    thresholds = _get_sliding_windows(evidence, RADIUS)[driven_idx] / np.where(
        within_slack, LIKELY_FACTOR, OVERWHELMING_FACTOR
    )
    road_mask = np.zeros(evidence.shape, bool)
    road_mask[driven_idx] = evidence[driven_idx] >= thresholds.max(axis=(1, 2))
    skeleton = _prune_spurs(_skeletonize(~_dilate(~_dilate(road_mask))))

    x, y = (
        index + _HALO
        for index in np.nonzero((skeleton | (evidence > 0))[_HALO:-_HALO, _HALO:-_HALO])
    )
    costs = np.where(
        _get_sliding_windows(skeleton, HALF_WIDTH)[x, y], 0, TILE_CELLS
    ) + _build_distance_kernel(HALF_WIDTH)
    window_size = 2 * HALF_WIDTH + 1
    dx, dy = (
        np.array(
            np.divmod(costs.reshape(-1, window_size**2).argmin(axis=1), window_size)
        )
        - HALF_WIDTH
    )
    cell_ids = (x + west) * CELL_ID_STRIDE + y + south
    connected = _flood_fill_from_centre(_get_sliding_windows(skeleton, RADIUS)[x, y])
    lengths = (
        _estimate_length_per_cell(
            connected, np.cos(np.radians((y + south) / CELLS_PER_DEGREE))
        )
        * CELL_KM
    )
    home_ids = cell_ids + dx * CELL_ID_STRIDE + dy
    return pa.table(
        {
            "cell": cell_ids,
            "home": home_ids,
            "arms": _count_arms(connected),
            "length_km": lengths,
        }
    )


def _build_distance_kernel(radius: int) -> np.ndarray:
    return np.hypot(*np.mgrid[-radius : radius + 1, -radius : radius + 1])


def _get_sliding_windows(grid: np.ndarray, radius: int) -> np.ndarray:
    return sliding_window_view(np.pad(grid, radius), (2 * radius + 1,) * 2)


def _stack_neighbours(grids: np.ndarray) -> np.ndarray:
    """Stack eight shifted copies of the grids, one per neighbour, ordered clockwise from north."""
    padded = np.pad(grids, [(0, 0)] * (grids.ndim - 2) + [(1, 1)] * 2)
    size = grids.shape[-1]
    return np.stack(
        [
            padded[..., 1 + dx : 1 + dx + size, 1 + dy : 1 + dy + size]
            for dx, dy in _CLOCKWISE_OFFSETS
        ]
    )


def _dilate(grids: np.ndarray) -> np.ndarray:
    return grids | _stack_neighbours(grids).any(axis=0)


def _count_removable_sides(neighbours: np.ndarray) -> np.ndarray:
    """Count each cell's sides (up to four) that have neighbours, or return 0 where removal would break connectivity."""
    pairs = neighbours | np.roll(neighbours, -1, axis=0)
    return np.minimum(pairs[::2].sum(axis=0), pairs[1::2].sum(axis=0)) * (
        (~neighbours[::2] & pairs[1::2]).sum(axis=0) == 1
    )


def _skeletonize(mask: np.ndarray) -> np.ndarray:
    """Thin the mask from alternating sides, preserving line endpoints and connectivity."""
    for iteration in range(2 * HALF_WIDTH):
        neighbours = np.roll(_stack_neighbours(mask), 4 * iteration, axis=0)
        is_protected = (neighbours[0] | neighbours[1] | ~neighbours[3]) & neighbours[2]
        mask = mask & (
            is_protected | ~np.isin(_count_removable_sides(neighbours), (2, 3))
        )
    return mask


def _prune_spurs(skeleton: np.ndarray) -> np.ndarray:
    """Remove short spurs by eroding all endpoints, then dilating the remaining ones along the original skeleton."""
    pruned = skeleton
    for _ in range(RADIUS):
        pruned = pruned & (_count_removable_sides(_stack_neighbours(pruned)) != 1)
    endpoints = pruned & (
        (_count_removable_sides(neighbours := _stack_neighbours(pruned)) == 1)
        | ~neighbours.any(axis=0)
    )
    for _ in range(RADIUS):
        endpoints = _dilate(endpoints) & skeleton
    return pruned | endpoints


def _flood_fill_from_centre(windows: np.ndarray) -> np.ndarray:
    filled = np.broadcast_to(_build_distance_kernel(RADIUS) == 0, windows.shape)
    while ((expanded := filled | _dilate(filled) & windows) != filled).any():
        filled = expanded
    return filled


def _count_arms(windows: np.ndarray) -> np.ndarray:
    """Count the separate line segments on each window's border. Cells on either side of a corner are connected."""
    border = np.concatenate(
        [
            np.rot90(windows, rotations, axes=(1, 2))[:, 0, :-1]
            for rotations in range(4)
        ],
        axis=1,
    )
    border[:, :: 2 * RADIUS] |= (
        np.roll(border, 1, axis=1) & np.roll(border, -1, axis=1)
    )[:, :: 2 * RADIUS]
    return (border & ~np.roll(border, 1, axis=1)).sum(axis=1)


def _estimate_length_per_cell(
    windows: np.ndarray, cell_widths: np.ndarray
) -> np.ndarray:
    """Estimate the line length per cell in each window, in cell heights. A line of length L has variance L^2 / 12."""
    dx, dy = np.mgrid[-RADIUS : RADIUS + 1, -RADIUS : RADIUS + 1]
    coords = dx * cell_widths[:, None, None] + 1j * dy
    centred = coords - coords.mean(axis=(1, 2), where=windows, keepdims=True)
    variance, anisotropy = (
        np.abs(np.square(term).mean(axis=(1, 2), where=windows))
        for term in (np.abs(centred), centred)
    )
    return np.sqrt(12 * (variance + anisotropy) / 2 + 1) / windows.sum(axis=(1, 2))
