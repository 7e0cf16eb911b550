"""Deep-shallow sorting (Manzini and Ferragina, 2004) of strings stored in a single buffer.

Multikey quicksort orders the strings by their leading bytes. Groups still tied at that shallow
depth share a long prefix and are sorted with blind tries. Both steps are vectorized across groups.
"""

import numpy as np

from goalmouth.llm.arrays import expand_counts, mark_run_starts, find_runs

SHALLOW_DEPTH = 24

# Entry n is the mask that keeps the first n bytes of a big-endian word.
_PREFIX_MASKS = np.array([2**64 - 2 ** (64 - 8 * n) for n in range(9)], np.uint64)


def sort_strings(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    buckets: np.ndarray,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings at ``starts`` in ``data`` by bucket, then length, then bytes.

    Returns the sort indices and a mask of the sorted strings that differ from their predecessor.
    """
    order = np.lexsort((lengths, buckets))
    is_start = mark_run_starts(buckets[order], lengths[order])
    reader = _StringReader(data, starts, lengths)
    _multikey_quicksort(reader, order, is_start, shallow_depth)

    tied = np.flatnonzero(~_is_singleton(is_start))
    ranks = _BlindTries(reader, order[tied], is_start[tied], shallow_depth).ranks()
    sort_idx = np.argsort(ranks, kind="stable")
    order[tied], is_start[tied] = order[tied][sort_idx], mark_run_starts(
        ranks[sort_idx]
    )
    return order, is_start


class _StringReader:
    """Reads strings eight bytes at a time, zero-padding past the end of each string."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._words = np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))
        self._starts = starts.astype(np.int64)
        self._lengths = lengths.astype(np.int64)

    def word(self, rows: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Return the eight bytes of each string starting at byte offset ``depth``."""
        lengths = self._lengths[rows]
        depth = np.minimum(depth, lengths)
        mask = _PREFIX_MASKS[np.minimum(lengths - depth, 8)]
        return self._words[self._starts[rows] + depth] & mask

    def bit(self, rows: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each string's bit at ``position``, counting from the most significant bit."""
        first_byte = (self.word(rows, position >> 3) >> 56).astype(np.int64)
        return (first_byte >> (7 - (position & 7))) & 1

    def first_difference(
        self, rows: np.ndarray, other_rows: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the position of the first differing bit in each pair, or -1 if there is none.

        Paired strings must have equal length. Comparison starts at byte offset ``depth``.
        """
        positions = np.full(len(rows), -1)
        tied = np.arange(len(rows))
        while len(tied := tied[self._lengths[rows[tied]] > depth]):
            bits = self.word(rows[tied], depth) ^ self.word(other_rows[tied], depth)
            differs = bits != 0
            bits = bits[differs]
            for shift in (1, 2, 4, 8, 16, 32):
                bits |= bits >> shift
            positions[tied[differs]] = 8 * depth + np.bitwise_count(~bits).astype(
                np.int64
            )
            tied, depth = tied[~differs], depth + 8
        return positions


def _is_singleton(is_start: np.ndarray) -> np.ndarray:
    return is_start & np.roll(is_start, -1)


def _multikey_quicksort(
    reader: _StringReader, order: np.ndarray, is_start: np.ndarray, shallow_depth: int
) -> None:
    """Sort groups in place by three-way partitioning.

    Only the partition equal to the pivot advances to the next word.
    """
    rng = np.random.default_rng(0)
    active = np.flatnonzero(~_is_singleton(is_start))
    depth = np.zeros(len(active), np.int64)
    while len(active):
        group_starts, group_sizes = find_runs(is_start[active])
        group_ids = np.repeat(np.arange(len(group_starts)), group_sizes)
        words = reader.word(order[active], depth)
        pivots = words[group_starts + rng.integers(group_sizes)][group_ids]
        partition = 3 * group_ids + (words >= pivots) + (words > pivots)
        sort_idx = np.argsort(partition, kind="stable")
        order[active], is_start[active] = order[active][sort_idx], mark_run_starts(
            partition[sort_idx]
        )
        depth = (depth + 8 * (words == pivots))[sort_idx]
        unsorted = ~_is_singleton(is_start[active]) & (depth < shallow_depth)
        active, depth = active[unsorted], depth[unsorted]


class _BlindTries:
    """One binary trie per group, whose nodes store only the position of the bit they branch on.

    Insertion follows those bits to a leaf and does a full comparison with that leaf's string only.
    Either the strings are equal, or their first differing bit defines a new node. An edge stores a
    node index or, for a leaf, the bitwise complement of a string index. Edge ``g`` points to the
    root of group ``g``; the two child edges of each node are stored after the root edges.
    """

    def __init__(
        self, reader: _StringReader, rows: np.ndarray, is_start: np.ndarray, depth: int
    ) -> None:
        self._strings = reader
        self._rows = rows
        self._depth = depth
        self._group = np.cumsum(is_start) - 1
        self._roots = int(is_start.sum())
        self._edges = ~np.flatnonzero(is_start)
        self._branch_bit = np.empty(0, np.int64)
        self._leaf = np.arange(len(rows))
        pending = np.random.default_rng(0).permutation(np.flatnonzero(~is_start))
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return each string's rank in left-to-right leaf order. Equal strings share a rank."""
        level = self._edges[: self._roots]
        while (is_internal := level >= 0).any():
            parent, side = expand_counts(1 + is_internal)
            level = level[parent]
            is_internal = is_internal[parent]
            level[is_internal] = self._edges[
                self._roots + 2 * level[is_internal] + side[is_internal]
            ]
        leaf_ranks = np.empty(len(self._rows), np.int64)
        leaf_ranks[~level] = np.arange(len(level))
        return leaf_ranks[self._leaf]

    def _insert(self, items: np.ndarray) -> np.ndarray:
        """Insert at most one string per edge and return the strings to retry."""
        leaves = ~self._edges[
            self._descend(items, np.full(len(items), np.iinfo(np.int64).max))
        ]
        diff_bits = self._strings.first_difference(
            self._rows[items], self._rows[leaves], self._depth
        )
        self._leaf[items[diff_bits < 0]] = leaves[diff_bits < 0]
        items = items[diff_bits >= 0]
        diff_bits = diff_bits[diff_bits >= 0]

        edges, inserted = np.unique(self._descend(items, diff_bits), return_index=True)
        children = np.column_stack([~items[inserted], self._edges[edges]])
        goes_right = (
            self._strings.bit(self._rows[items[inserted]], diff_bits[inserted]) == 1
        )
        children[goes_right] = children[goes_right, ::-1]
        self._edges[edges] = len(self._branch_bit) + np.arange(len(edges))
        self._edges = np.concatenate([self._edges, children.ravel()])
        self._branch_bit = np.concatenate([self._branch_bit, diff_bits[inserted]])
        return np.delete(items, inserted)

    def _descend(self, items: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the edge where each string reaches a leaf or a node at or past its bit limit."""
        edges = self._group[items]
        active = np.arange(len(items))
        while len(active):
            nodes = self._edges[edges[active]]
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            before_limit = self._branch_bit[nodes] < bit_limits[active]
            active = active[before_limit]
            nodes = nodes[before_limit]
            side = self._strings.bit(self._rows[items[active]], self._branch_bit[nodes])
            edges[active] = self._roots + 2 * nodes + side
        return edges
