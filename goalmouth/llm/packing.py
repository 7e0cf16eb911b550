"""Pack documents into training sequences by concatenating tokens and splitting at a fixed length.

Prefix sums over per-partition token counts give each document its offset in a global token stream.
Sequence ``n`` is the ``n``-th window of that stream, so only the last sequence needs padding.
Texts are tokenized once, and nothing is shuffled until sequences are assembled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.llm.arrays import (
    to_binary_array,
    expand_counts,
    counts_to_offsets,
    concat_ranges,
    to_byte_buffers,
    slice_by_bytes,
)
from goalmouth.llm.corpus import documents
from goalmouth.llm.prefix_sums import Batches, map_with_positions
from goalmouth.llm.tokens import Encoder, read_tokenizer

SEQUENCE_LENGTH = 1024

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document segment in each sequence.

    A segment covers ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``,
    and is placed at ``offset`` in ``sequence_id``. Its token ids are stored in ``ids`` as
    little-endian 32-bit integers.

    Every document ends with the separator, so an empty or null text is one token long. Long texts
    span multiple sequences, and repeated rows are packed once per occurrence. Input order is
    preserved; shuffle the documents beforehand to change it.
    """
    if sequence_length < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = Encoder(read_tokenizer(tokenizer_path))

    def tokenize(batches: Batches) -> Batches:
        for chunk in (chunk for batch in batches for chunk in slice_by_bytes(batch)):
            ids, offsets = encoder.encode(chunk["text"])
            token_counts = np.diff(offsets) + 1
            ids = to_binary_array(
                np.insert(ids, offsets[1:], separator_id),
                counts_to_offsets(token_counts),
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": ids, "doc_tokens": token_counts}
            )

    def split_into_segments(batches: Batches) -> Batches:
        return (
            _split_at_window_boundaries(batch, sequence_length) for batch in batches
        )

    schema = "doc_id long, ids binary, doc_tokens long"
    tokenized = map_with_positions(
        documents(docs, readable=True), tokenize, schema, "doc_tokens"
    )
    return tokenized.mapInArrow(split_into_segments, _PIECES_SCHEMA)


def _split_at_window_boundaries(
    docs: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    positions = docs["position"].to_numpy()
    token_counts = docs["doc_tokens"].to_numpy()
    doc_idx, segment_idx = expand_counts(
        (positions + token_counts - 1) // window_size - positions // window_size + 1
    )
    sequence_ids = positions[doc_idx] // window_size + segment_idx
    starts = np.maximum(sequence_ids * window_size, positions[doc_idx])
    lengths = (
        np.minimum(
            (sequence_ids + 1) * window_size, (positions + token_counts)[doc_idx]
        )
        - starts
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "start": starts - positions[doc_idx],
            "length": lengths,
            "ids": to_binary_array(
                to_byte_buffers(docs["ids"])[0], 4 * counts_to_offsets(lengths)
            ),
            "doc_tokens": token_counts[doc_idx],
            "sequence_id": sequence_ids,
            "offset": starts % window_size,
        }
    )


def with_checksums(segments: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed segments so a trainer can verify what it loads."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with its padded ``input_ids`` and its ``boundaries``.

    The boundaries list each segment's ``offset``, ``length``, ``doc_id`` and ``start`` in order,
    which a trainer needs to mask attention across documents.
    """

    @F.arrow_udf("array<int>")
    def pad_sequences(packed: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(packed)
        padded_offsets = np.arange(len(offsets)) * sequence_length
        ids = np.full(padded_offsets[-1], padding_id, np.int32)
        ids[concat_ranges(padded_offsets[:-1], np.diff(offsets) // 4)] = data.view(
            "<i4"
        )
        return pa.ListArray.from_arrays(padded_offsets, ids)

    boundary = F.struct("offset", "length", "doc_id", "start").alias("boundary")
    sorted_segments = F.array_sort(F.collect_list(F.struct(boundary, "ids")))
    ids = pad_sequences(
        F.reduce("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    )
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("input_ids"),
            F.col("pieces.boundary").alias("boundaries"),
        )
    )
