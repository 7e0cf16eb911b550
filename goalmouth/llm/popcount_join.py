"""Hamming-distance self-join of 64-bit fingerprints, using a grid range join on popcounts.

A fingerprint is embedded as the popcount of each of its 32 two-bit segments. Flipping a bit changes
one popcount by one, so the Manhattan distance between two embeddings is a lower bound on the
Hamming distance. Candidate pairs within the radius by that bound are then verified exactly.

The range join has two levels. Near points differ on at most ``radius`` axes, so they share a cell
in at least one of several coarse grids, each of which ignores some axes. Spark partitions by those
cells. Each task then refines its cells axis by axis, pruning the pairs of child cells that are no
longer within the radius.

A large cluster of near-duplicates skews a few cells. Spark splits those further, and each task
skips cells that it has already connected, so the work is not quadratic in the cluster size.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.llm.arrays import expand_counts, mark_run_starts
from goalmouth.llm.prefix_sums import Batches
from goalmouth.operators.joins import lookup_join
from goalmouth.sources.scratch import materialize

NUM_AXES = 32
MAX_CELL_POINTS = 4096

_LOW_BITS = 0x5555555555555555
# The probability that two random fingerprints have the same popcount in a segment.
_AXIS_MATCH_PROBABILITY = 3 / 8
_POINTS_PER_CELL = 64
_AXES_PER_STEP = 2
_PAIR_BATCH_SIZE = 1 << 14


def link_fingerprints(
    points: DataFrame, radius: int, max_cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Return ``source``/``target`` edges with the same components as all pairs within ``radius``.

    ``points`` is a materialized table of distinct ``fingerprint`` values, each with an ``id``. Each
    task reduces its matches to one edge per point, so a dense cluster never emits all its pairs.
    Cells with more than ``max_cell_points`` points are split without losing any matches.
    """
    if not 0 <= radius <= NUM_AXES - 2:
        raise ValueError(f"the distance must be between 0 and {NUM_AXES - 2}")
    masks = (
        np.array(build_coarse_grid_masks(points.count(), radius), np.uint64)
        .view(np.int64)
        .tolist()
    )
    # A half adder gives the two bits of each popcount.
    low, high = (
        F.shiftrightunsigned("fingerprint", shift).bitwiseAND(_LOW_BITS)
        for shift in (0, 1)
    )
    popcounts = F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))
    assignments = points.select(
        "id",
        "fingerprint",
        popcounts.alias("counts"),
        F.explode(F.lit(masks)).alias("mask"),
    ).selectExpr("id", "fingerprint", "xxhash64(mask, counts & mask) AS cell")

    def build_edges(batches: Batches) -> Batches:
        return (_spanning_edges(batch, radius) for batch in _rebatch_by_cell(batches))

    by_cell = split_oversized_cells(assignments, radius, max_cell_points).repartition(
        "cell"
    )
    return by_cell.sortWithinPartitions("cell").mapInArrow(
        build_edges, "source long, target long"
    )


def split_oversized_cells(
    assignments: DataFrame, radius: int, max_cell_points: int
) -> DataFrame:
    """Split skewed cells of (``id``, ``fingerprint``, ``cell``) rows, keeping near pairs together.

    The bits that vary within an oversized cell are assigned round-robin to ``radius + 1`` bands.
    Two near points agree on at least one band, so each value of each band becomes a new cell. This
    repeats until no cell has more than ``max(max_cell_points, 2 ** radius)`` points.
    """
    varying_bits = "filter(sequence(0, 63), bit -> bit_get(varying, bit) = 1)"
    band_bits = f"filter({varying_bits}, (bit, nth) -> nth % {radius + 1:d} = band)"
    band_mask = f"aggregate({band_bits}, 0L, (mask, bit) -> mask | shiftleft(1L, bit))"
    final_assignments = []
    while True:
        oversized_cells = materialize(
            assignments.groupBy("cell")
            .agg(
                F.expr("count(*) n"),
                F.expr("bit_or(fingerprint) ^ bit_and(fingerprint) varying"),
            )
            .filter((F.col("n") > max_cell_points) & (F.bit_count("varying") > radius))
            .selectExpr(
                "cell",
                f"transform(sequence(0, {radius:d}), band -> {band_mask}) AS bands",
            )
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, final_assignments, assignments)
        with_bands = lookup_join(assignments, oversized_cells, ["cell"])
        final_assignments.append(with_bands.filter("bands IS NULL").drop("bands"))
        assignments = (
            materialize(with_bands.filter("bands IS NOT NULL"))
            .withColumn("band", F.explode("bands"))
            .selectExpr(
                "id", "fingerprint", "xxhash64(cell, band, fingerprint & band) AS cell"
            )
        )


def build_coarse_grid_masks(num_points: int, radius: int) -> list[int]:
    """Return a bit mask of the retained axes for each coarse grid.

    Axes are assigned round-robin to bands, and each grid ignores ``radius`` bands. More bands mean
    more grids with smaller cells, so bands are added until the expected cell size is small enough.
    """
    num_bands = radius + 2
    while (
        num_bands < NUM_AXES
        and num_points
        * _AXIS_MATCH_PROBABILITY ** (NUM_AXES - NUM_AXES * radius / num_bands)
        > _POINTS_PER_CELL
    ):
        num_bands += 1
    band_masks = [
        sum(3 << 2 * axis for axis in range(band, NUM_AXES, num_bands))
        for band in range(num_bands)
    ]
    return [sum(subset) for subset in combinations(band_masks, num_bands - radius)]


def find_near_pairs(
    cell_ids: np.ndarray,
    fingerprints: np.ndarray,
    radius: int,
    get_components: Callable[[], np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for points that share a coarse cell and are within the radius.

    ``get_components`` returns each point's current zero-based connected component id. If it is
    given, pairs of cells that lie entirely in one component are skipped.
    """
    popcounts = fingerprints - ((fingerprints >> 1) & np.uint64(_LOW_BITS))
    order = np.lexsort((popcounts, cell_ids))
    cell_ids, popcounts = cell_ids[order], popcounts[order]
    # With unary-encoded popcounts, the number of differing bits equals the Manhattan distance.
    unary = popcounts | ((popcounts >> 1) & np.uint64(_LOW_BITS))

    # At each level, a cell is a contiguous run of points. The last level has one cell per point.
    axes_per_level = [*range(0, NUM_AXES + 1, _AXES_PER_STEP), NUM_AXES]
    masks = [np.uint64(2**64 - 2 ** (64 - 2 * num_axes)) for num_axes in axes_per_level]
    cell_starts = [
        np.flatnonzero(mark_run_starts(cell_ids, popcounts & mask))
        for mask in masks[:-1]
    ]
    cell_starts.append(np.arange(len(cell_ids)))
    child_offsets = [
        np.append(np.searchsorted(finer, coarser), len(finer))
        for coarser, finer in zip(cell_starts, cell_starts[1:], strict=False)
    ]

    multi_point_cells = np.flatnonzero(
        np.diff(cell_starts[0], append=len(cell_ids)) > 1
    )
    stack = [(0, multi_point_cells, multi_point_cells)]
    while stack:
        level, left, right = stack.pop()
        if len(left) > _PAIR_BATCH_SIZE:
            stack.append((level, left[_PAIR_BATCH_SIZE:], right[_PAIR_BATCH_SIZE:]))
            left = left[:_PAIR_BATCH_SIZE]
            right = right[:_PAIR_BATCH_SIZE]
        cell_component = _sole_component(
            get_components()[order] if get_components else order, cell_starts[level]
        )
        disconnected = (cell_component[left] != cell_component[right]) | (
            cell_component[left] < 0
        )
        if not disconnected.any():
            continue
        left, right = _child_pairs(
            child_offsets[level], left[disconnected], right[disconnected]
        )
        starts, mask = cell_starts[level + 1], masks[level + 1]
        in_radius = (
            np.bitwise_count((unary[starts[left]] ^ unary[starts[right]]) & mask)
            <= radius
        )
        left, right = left[in_radius], right[in_radius]
        if level + 1 < len(child_offsets):
            stack.append((level + 1, left, right))
        else:
            left, right = order[left], order[right]
            distance = np.bitwise_count(fingerprints[left] ^ fingerprints[right])
            verified = (distance <= radius) & (left != right)
            yield left[verified], right[verified]


def _sole_component(components: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return the component id of each run of points, or -1 if the run spans several components."""
    min_component = np.minimum.reduceat(components, run_starts)
    return np.where(
        min_component == np.maximum.reduceat(components, run_starts), min_component, -1
    )


def _child_pairs(
    child_offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand pairs of parent cells into the unordered pairs of their child cells."""
    right_counts = child_offsets[right + 1] - child_offsets[right]
    pair_idx, flat_idx = expand_counts(
        (child_offsets[left + 1] - child_offsets[left]) * right_counts
    )
    row, column = np.divmod(flat_idx, right_counts[pair_idx])
    left = child_offsets[left][pair_idx] + row
    right = child_offsets[right][pair_idx] + column
    return left[left <= right], right[left <= right]


def _spanning_edges(batch: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Return edges from each linked id to the minimum id of its component within this batch."""
    cell_ids = batch["cell"].to_numpy()
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    ids, vertex = np.unique(batch["id"].to_numpy(), return_inverse=True)
    root = np.arange(len(ids))
    for left, right in find_near_pairs(
        cell_ids, fingerprints, radius, lambda: root[vertex]
    ):
        left, right = vertex[left], vertex[right]
        while (disconnected := root[left] != root[right]).any():
            left = root[left[disconnected]]
            right = root[right[disconnected]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
    non_root = ids[root] != ids
    return pa.record_batch({"source": ids[non_root], "target": ids[root][non_root]})


def _rebatch_by_cell(batches: Batches) -> Batches:
    """Rebatch input sorted by ``cell`` so that no cell spans two batches."""
    remainder = []
    for batch in batches:
        batch = pa.concat_batches([*remainder, batch])
        cell_ids = batch["cell"].to_numpy()
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        if last_cell_start:
            yield batch.slice(0, last_cell_start)
        remainder = [batch.slice(last_cell_start)]
    yield from remainder
