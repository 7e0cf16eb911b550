"""Near-duplicate detection with SimHash (Charikar, 2002) over word shingles."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from goalmouth.llm.corpus import documents, filter_documents_by_id, text_or_empty
from goalmouth.llm.popcount_join import MAX_CELL_POINTS, link_fingerprints
from goalmouth.operators.graphs import connected_components
from goalmouth.operators.joins import lookup_join
from goalmouth.sources.scratch import materialize

HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 60_000


def simhash(text: str = "text", shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash fingerprint of a text column as a signed long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 of more than half the shingles, counting duplicates. Text with fewer than ``shingle_words``
    words forms a single shingle. Null or blank text has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return compute_fingerprints(text_or_empty(text).cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = max(min(shingle_words, len(words)), 1)
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        end = min(start + _SHINGLE_BATCH_SIZE, num_shingles)
        shingles = zip(*(words[start + i : end + i] for i in range(width)), strict=True)
        hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
        bits = np.unpackbits(np.fromiter(hashes, "<u8", end - start).view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, :func:`simhash` ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its smallest ``doc_id``. Blank texts are linked like any other. Duplicate rows
    each get the same result.
    """
    fingerprint = simhash(shingle_words=shingle_words).alias("fingerprint")
    fingerprints = materialize(documents(docs).select("doc_id", fingerprint))
    return group_fingerprints(fingerprints, max_distance)


def group_fingerprints(
    df: DataFrame, max_distance: int, cell_points: int = MAX_CELL_POINTS
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before the search, so identical ones count as a single point.
    """
    points = materialize(df.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    edges = link_fingerprints(points, max_distance, cell_points)
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    components = connected_components(materialize(symmetric_edges.distinct()))
    labels = points.join(components, F.col("id") == F.col("vertex"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return lookup_join(df, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, preserving all columns."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_documents_by_id(docs, components.filter("doc_id = component_id"))
