"""Exact substring deduplication across documents, using a bucketed suffix array.

A *window* is a suffix truncated to the minimum match length. Its *anchor* (minimizer) is the
smallest hash among its half-length substrings. Equal windows have equal anchors, so the suffix
array can be partitioned into buckets by anchor. Adjacent windows usually share an anchor and are
shuffled together as one *segment*. Documents are partitioned into shards of a few megabytes, then:

1. Each shard sends its anchors to the buckets, which return those found in multiple documents. No
   other suffix can match, so most of the text never leaves its shard.
2. Each shard deduplicates the segments at those anchors and sends them to the buckets.
3. Each bucket orders their suffixes with a deep-shallow sort and reports those that match a suffix
   of an earlier document. Hashes are only used for routing; matches always compare the bytes.
4. Each shard removes the reported windows from its documents.

To avoid skew, the windows of a hot anchor are routed individually by a hash of all their bytes, so
that no single bucket has to sort them all.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from goalmouth.llm.arrays import (
    to_binary_array,
    expand_counts,
    counts_to_offsets,
    concat_ranges,
    to_byte_buffers,
    mark_run_starts,
    find_runs,
    splitmix64,
)
from goalmouth.llm.corpus import documents
from goalmouth.llm.deep_shallow import sort_strings

# Each message between tasks is one row, with each field packed into a binary value of this dtype.
_FIELD_DTYPES = {
    "tag": np.uint32,
    "occurrences": np.uint32,
    "shared": np.bool_,
    "hot": np.bool_,
    "doc_id": np.int64,
    "start": np.uint32,
    "length": np.uint16,
    "text": np.uint8,
    # Ranges of start positions of duplicate windows.
    "cut_from": np.uint32,
    "cut_to": np.uint32,
    # Segments that reuse the result of an identical segment in the same document.
    "twin": np.uint32,
    "twin_of": np.uint32,
    "twin_windows": np.uint8,
}
_DUPLICATE_FIELDS = ("twin", "twin_of", "twin_windows")
_MESSAGE_SCHEMA = "receiver int, sender long, " + ", ".join(
    f"{name} binary" for name in _FIELD_DTYPES
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"

_WINDOWS_PER_SEGMENT = 64
_MAX_WINDOW_BYTES = 60_000
_HASH_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

Key = tuple[pa.Scalar, ...]


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = 50,
    shard_bytes: int = 4 << 20,
    hot_count: int = 10_000,
) -> DataFrame:
    """Remove every ``window``-byte substring that also occurs in a document with a smaller id.

    Returns each row's ``doc_id``, its UTF-8 length ``n_bytes``, the maximal ``removed`` byte ranges
    and the ``kept`` bytes, which may be split mid-character. Duplicates are matched against the
    original input and never span two documents.

    Null or short text is left intact, as is text that only repeats within its own document. Rows
    with the same id are not deduplicated against each other, so duplicate rows get the same result.

    ``shard_bytes`` is the amount of text a task holds at once, and an anchor is hot if it occurs
    more than ``hot_count`` times. Neither affects the result.
    """
    if not 1 <= window <= _MAX_WINDOW_BYTES:
        raise ValueError(f"a window must have 1 to {_MAX_WINDOW_BYTES} bytes")
    docs = documents(docs)
    total_bytes = (
        docs.agg(F.sum(F.octet_length("text").cast("long") + window)).first()[0] or 0
    )
    steps = _DedupSteps(window, total_bytes // shard_bytes + 1, hot_count)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group_by_receiver(df: DataFrame) -> GroupedData:
        # Assign receivers round-robin to balance the tasks, which hash partitioning would not do.
        return df.repartitionById(num_partitions, "receiver").groupBy("receiver")

    def apply_step(step: Callable, groups: GroupedData) -> GroupedData:
        return group_by_receiver(
            groups.applyInArrow(lambda key, rows: step(key, rows), _MESSAGE_SCHEMA)
        )

    def apply_to_shards(
        step: Callable, messages: GroupedData, schema: str
    ) -> DataFrame:
        return shards.cogroup(messages).applyInArrow(
            lambda key, a, b: step(key, a, b), schema
        )

    # All three passes over the shards reuse the same shuffle output.
    shard_id = F.pmod(F.xxhash64("doc_id"), F.lit(steps.count)).cast("int")
    shards = group_by_receiver(docs.withColumn("receiver", shard_id))
    shared_anchors = apply_step(
        steps.find_shared, apply_step(steps.list_anchors, shards)
    )
    segments = group_by_receiver(
        apply_to_shards(steps.send_segments, shared_anchors, _MESSAGE_SCHEMA)
    )
    return apply_to_shards(
        steps.cut_repeats, apply_step(steps.find_repeats, segments), _RESULT_SCHEMA
    )


class _Shard:
    """The concatenated texts of a shard, sorted so that every pass sees the same order."""

    def __init__(self, docs: pa.Table) -> None:
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = docs["doc_id"].to_numpy()
        self.data, self.bounds = to_byte_buffers(docs["text"])

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def segments(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, start offset and window count of each segment."""
        anchors = _compute_anchors(self.data, window)
        past_last_window = np.maximum(self.bounds[1:] - window + 1, self.bounds[:-1])
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[: len(anchors)] = mark_run_starts(anchors)
        is_boundary[self.bounds] = is_boundary[past_last_window] = True
        starts, counts = find_runs(is_boundary[:-1])
        in_bounds = starts < past_last_window[self.row_at(starts)]
        starts = starts[in_bounds]
        counts = counts[in_bounds]

        run_idx, chunk_idx = expand_counts(-(-counts // _WINDOWS_PER_SEGMENT))
        offsets = chunk_idx * _WINDOWS_PER_SEGMENT
        starts = starts[run_idx] + offsets
        return (
            anchors[starts],
            starts,
            np.minimum(counts[run_idx] - offsets, _WINDOWS_PER_SEGMENT),
        )


@dataclass(frozen=True)
class _DedupSteps:
    """The alternating shard and bucket steps, over ``count`` shards and ``count`` buckets."""

    window: int
    count: int
    hot_count: int

    def address(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a bucket (high 32 bits) and a tag within that bucket (low 32 bits)."""
        return (splitmix64(hashes) % np.uint64(self.count << 32)).astype(np.int64)

    def list_anchors(self, key: Key, docs: pa.Table) -> pa.Table:
        """Shard step: emit each anchor, its count and whether it occurs in multiple documents."""
        shard = _Shard(docs)
        anchors, starts, _ = shard.segments(self.window)
        addresses = self.address(anchors)
        order = np.argsort(addresses, kind="stable")
        run_starts, counts = find_runs(mark_run_starts(addresses[order]))
        rows = shard.row_at(starts)[order]
        addresses = addresses[order[run_starts]]
        is_shared = rows[run_starts] != rows[run_starts + counts - 1]
        return _pack_messages(
            key, addresses >> 32, tag=addresses, occurrences=counts, shared=is_shared
        )

    def find_shared(self, key: Key, messages: pa.Table) -> pa.Table:
        """Bucket step: report to each shard which of its anchors occur in multiple documents."""
        tags = _unpack_field(messages, "tag")
        shards = _get_senders(messages, "tag")
        _, inverse, shard_counts = np.unique(
            tags, return_inverse=True, return_counts=True
        )
        is_hot = (
            np.bincount(inverse, _unpack_field(messages, "occurrences"))[inverse]
            > self.hot_count
        )
        is_shared = _unpack_field(messages, "shared") | (shard_counts[inverse] > 1)
        return _pack_messages(
            key, shards[is_shared], tag=tags[is_shared], hot=is_hot[is_shared]
        )

    def send_segments(self, key: Key, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Shard step: emit the first occurrence of each distinct segment at a shared anchor.

        Other occurrences are duplicates, either in a later document or in the same one (the
        ``twin`` fields). Their positions are routed back to this shard through a bucket.
        """
        shard = _Shard(docs)
        addresses, starts, counts = self._shared_segments(shard, messages)
        ids, lengths = shard.ids[shard.row_at(starts)], counts + self.window - 1
        first = _find_first_occurrences(shard.data, starts, lengths, addresses, ids)
        is_first = first == np.arange(len(first))
        cross_doc = ids > ids[first]
        same_doc = ~is_first & ~cross_doc

        def pack_loopback(**fields: np.ndarray) -> pa.Table:
            return _pack_messages(
                key, np.full(len([*fields.values()][0]), key[0].as_py()), **fields
            )

        cut_from, cut_to = _merge_ranges(
            starts[cross_doc], (starts + counts)[cross_doc]
        )
        removals = pack_loopback(cut_from=cut_from, cut_to=cut_to)
        backrefs = pack_loopback(
            twin=starts[same_doc],
            twin_of=starts[first[same_doc]],
            twin_windows=counts[same_doc],
        )
        addresses, ids, starts, lengths = (
            x[is_first] for x in (addresses, ids, starts, lengths)
        )
        texts = to_binary_array(
            shard.data[concat_ranges(starts, lengths)], counts_to_offsets(lengths)
        )
        fields = {"tag": addresses, "doc_id": ids, "start": starts, "length": lengths}
        return pa.concat_tables(
            [removals, backrefs, _pack_messages(key, addresses >> 32, texts, **fields)]
        )

    def _shared_segments(
        self, shard: _Shard, messages: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the address, start offset and window count of each segment at a shared anchor.

        Segments at a hot anchor are split into single windows.
        """
        shared_addresses = _get_senders(messages, "tag") << 32 | _unpack_field(
            messages, "tag"
        )
        anchors, starts, counts = shard.segments(self.window)
        addresses = self.address(anchors)
        is_hot = np.isin(addresses, shared_addresses[_unpack_field(messages, "hot")])
        is_cold = np.isin(addresses, shared_addresses) & ~is_hot

        hot_starts = concat_ranges(starts[is_hot], counts[is_hot])
        hashes = np.zeros(len(hot_starts), np.uint64)
        for offset in range(self.window):
            hashes = (
                hashes * np.uint64(_HASH_MULTIPLIER) + shard.data[hot_starts + offset]
            )
        return (
            np.concatenate([addresses[is_cold], self.address(hashes)]),
            np.concatenate([starts[is_cold], hot_starts]),
            np.concatenate([counts[is_cold], np.ones_like(hot_starts)]),
        )

    def find_repeats(self, key: Key, messages: pa.Table) -> pa.Table:
        """Bucket step: report to each shard which of its windows occur in an earlier document."""
        data, tags, ids = (
            _unpack_field(messages, name) for name in ("text", "tag", "doc_id")
        )
        lengths = _unpack_field(messages, "length").astype(np.int64)
        origins = _get_senders(messages, "start") << 32 | _unpack_field(
            messages, "start"
        )
        starts = counts_to_offsets(lengths)[:-1]
        counts = lengths - self.window + 1
        is_duplicate = (
            ids > ids[_find_first_occurrences(data, starts, lengths, tags, ids)]
        )

        # Skip anchors whose segments are all identical: sorting their suffixes finds no new matches.
        unique_tags, variant_counts = np.unique(tags[~is_duplicate], return_counts=True)
        candidates = np.flatnonzero(
            ~is_duplicate & np.isin(tags, unique_tags[variant_counts > 1])
        )
        segment, offset = expand_counts(counts[candidates])
        segment = candidates[segment]
        depth = np.full(len(offset), self.window)
        ids = ids[segment]
        first = _find_first_occurrences(
            data, starts[segment] + offset, depth, tags[segment], ids
        )
        windows = (origins[segment] + offset)[ids > ids[first]]

        shard_bits = _get_senders(messages, "cut_from") << 32
        cut_from = [
            shard_bits | _unpack_field(messages, "cut_from"),
            origins[is_duplicate],
            windows,
        ]
        cut_to = [
            shard_bits | _unpack_field(messages, "cut_to"),
            (origins + counts)[is_duplicate],
            windows + 1,
        ]
        cut_from, cut_to = _merge_ranges(
            np.concatenate(cut_from), np.concatenate(cut_to)
        )
        removals = _pack_messages(key, cut_from >> 32, cut_from=cut_from, cut_to=cut_to)
        backrefs = {name: _unpack_field(messages, name) for name in _DUPLICATE_FIELDS}
        return pa.concat_tables(
            [removals, _pack_messages(key, _get_senders(messages, "twin"), **backrefs)]
        )

    def cut_repeats(self, _: Key, docs: pa.Table, messages: pa.Table) -> pa.Table:
        """Shard step: remove the duplicate byte ranges from each document."""
        shard = _Shard(docs)
        is_duplicate, is_removed = np.zeros((2, len(shard.data) + 1), bool)
        starts = _unpack_field(messages, "cut_from")
        ends = _unpack_field(messages, "cut_to")
        is_duplicate[concat_ranges(starts, ends - starts)] = True
        targets, sources, counts = (
            _unpack_field(messages, name) for name in _DUPLICATE_FIELDS
        )
        is_duplicate[concat_ranges(targets, counts)] = is_duplicate[
            concat_ranges(sources, counts)
        ]

        starts, ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        starts, ends = _merge_ranges(starts, ends + self.window - 1)
        is_removed[concat_ranges(starts, ends - starts)] = True
        # A merged range may span adjacent documents, so split it at document boundaries.
        is_run_start = mark_run_starts(is_removed)
        is_run_start[shard.bounds] = True
        starts, sizes = (
            values[is_removed[is_run_start]] for values in find_runs(is_run_start)
        )

        local_starts = starts - shard.bounds[shard.row_at(starts)]
        spans = pa.StructArray.from_arrays(
            [local_starts, local_starts + sizes], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, shard.bounds)
        kept_bytes = shard.data[~is_removed[:-1]]
        return pa.table(
            {
                "doc_id": shard.ids,
                "n_bytes": np.diff(shard.bounds),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": to_binary_array(
                    kept_bytes, shard.bounds - counts_to_offsets(sizes)[span_offsets]
                ),
            }
        )


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor of the window at each position, in chunks that fit the CPU cache."""
    half_window = (window + 1) // 2
    anchors = np.empty(max(len(data) - window + 1, 0), np.uint64)
    for start in range(0, len(anchors), _HASH_CHUNK_SIZE):
        hashes = data[start : start + _HASH_CHUNK_SIZE + window - 1] * np.uint64(
            _HASH_MULTIPLIER
        )
        width = 1
        while width < half_window:
            step = min(width, half_window - width)
            hashes = (
                hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, width, 1 << 64))
                + hashes[step:]
            )
            width += step
        while width < window:
            step = min(width - half_window + 1, window - width)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            width += step
        anchors[start : start + len(hashes)] = hashes
    return anchors


def _find_first_occurrences(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    tags: np.ndarray,
    ids: np.ndarray,
) -> np.ndarray:
    """For each string, return the index of an equal string with the smallest id."""
    order, is_run_start = sort_strings(data, starts, lengths, tags)
    order = order[np.lexsort((ids[order], np.cumsum(is_run_start)))]
    first = np.empty_like(order)
    first[order] = np.repeat(order[is_run_start], find_runs(is_run_start)[1])
    return first


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_range = starts > np.roll(ends, 1)
    is_new_range[:1] = True
    return starts[is_new_range], ends[np.roll(is_new_range, -1)]


def _pack_messages(
    sender: Key,
    receivers: np.ndarray,
    text: pa.Array | None = None,
    **fields: np.ndarray,
) -> pa.Table:
    """Pack the entries' fields and text into one message row per receiver."""
    order = np.argsort(receivers, kind="stable")
    run_starts, sizes = find_runs(mark_run_starts(receivers[order]))
    bounds = counts_to_offsets(sizes)
    packed = dict.fromkeys(_FIELD_DTYPES, pa.nulls(len(run_starts), pa.binary()))
    for name, values in fields.items():
        packed[name] = to_binary_array(
            values[order].astype(_FIELD_DTYPES[name]), bounds
        )
    if text is not None:
        data, offsets = to_byte_buffers(text.take(order))
        packed["text"] = to_binary_array(data, offsets[bounds])
    receivers = receivers[order[run_starts]].astype(np.int32)
    senders = np.full(len(run_starts), sender[0].as_py())
    return pa.table({"receiver": receivers, "sender": senders, **packed})


def _unpack_field(messages: pa.Table, name: str) -> np.ndarray:
    """Unpack one field from all messages into a flat array."""
    return to_byte_buffers(messages[name])[0].view(_FIELD_DTYPES[name])


def _get_senders(messages: pa.Table, name: str) -> np.ndarray:
    """Return the sender id of each entry in a field."""
    counts = (
        np.diff(to_byte_buffers(messages[name])[1])
        // np.dtype(_FIELD_DTYPES[name]).itemsize
    )
    return np.repeat(messages["sender"].to_numpy(), counts)
