"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from xxhash import xxh32_intdigest

from goalmouth.llm.arrays import (
    dictionary_encode_lists,
    expand_counts,
    counts_to_offsets,
    to_byte_buffers,
    slice_by_bytes,
)
from goalmouth.llm.corpus import bounded_sample, documents
from goalmouth.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from goalmouth.llm.prefix_sums import Batches

# ASCII character classes whose proportions in a text are used as features.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,",
    "!?",
    "|",
    "#$%&*+<=>@\\^_`{}~",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 7
_NUM_BINS = 10
# Feature layout: a bias term, then each statistic's value and one-hot bin, then hashed features.
_HASHED_FEATURE_OFFSET = 1 + _NUM_STATISTICS * (1 + _NUM_BINS)


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine, with its ``metadata`` columns and hash ``buckets`` count."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    buckets: int


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 20_000,
    buckets: int = 1 << 16,
    rank: int = 8,
    seed: int = 0,
) -> QualityModel:
    """Train on the full text of at most ``max_examples`` documents, sampled by a hash of the id.

    ``labels`` has ``doc_id`` and a ``quality`` of 0 or 1. Other values, including null, are
    ignored, and multiple labels for a document are averaged. ``metadata`` lists extra feature
    columns in ``docs``; numbers are binned by order of magnitude, and null is its own category.
    """
    docs = documents(docs, _metadata_tokens(docs, metadata), readable=True)
    doc_labels = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.avg("quality").alias("label")).join(
        docs, "doc_id", "left_semi"
    )
    train_docs = docs.join(
        F.broadcast(bounded_sample(doc_labels, "doc_id", max_examples, seed)), "doc_id"
    )

    def extract_features(batches: Batches) -> Batches:
        for chunk in (chunk for batch in batches for chunk in slice_by_bytes(batch)):
            rows = extract_document_features(chunk, buckets)
            offsets = counts_to_offsets(rows.counts)
            list_arrays = [
                pa.ListArray.from_arrays(offsets, x)
                for x in (rows.features, rows.values)
            ]
            names = ["id", "label", "features", "values"]
            yield pa.record_batch(
                [chunk["doc_id"], chunk["label"], *list_arrays], names=names
            )

    schema = "id long, label double, features array<int>, values array<float>"
    fm_model = fit_factorisation_machine(
        train_docs.mapInArrow(extract_features, schema),
        _HASHED_FEATURE_OFFSET + buckets,
        rank,
        seed,
    )
    return QualityModel(fm_model, tuple(metadata), buckets)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its quality is 1.

    Null or empty text is scored on text statistics and metadata alone, and duplicate rows get the
    same score. A model trained on no examples scores every row 0.5.
    """

    def score_batches(batches: Batches) -> Batches:
        for chunk in (chunk for batch in batches for chunk in slice_by_bytes(batch)):
            scores = model.machine.probabilities(
                extract_document_features(chunk, model.buckets)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "score": scores})

    with_metadata = documents(
        docs, _metadata_tokens(docs, model.metadata), readable=True
    )
    return with_metadata.mapInArrow(score_batches, "doc_id long, score double")


def extract_document_features(docs: pa.RecordBatch, buckets: int) -> SparseRows:
    """Build sparse features from ``text`` and ``metadata``. Word features have unit L2 norm."""
    num_docs = docs.num_rows
    counts, word_codes, vocabulary = dictionary_encode_lists(
        pc.ascii_split_whitespace(docs["text"])
    )
    word_rows, word_codes, term_counts = _count_terms(counts, word_codes, vocabulary)
    statistics = _compute_text_statistics(docs["text"], word_rows, term_counts)
    # Words in the same hash bucket merge into one feature, bounding a long text's feature count.
    keys = (
        word_rows << 32 | _hash_tokens(pc.utf8_lower(vocabulary), buckets)[word_codes]
    )
    keys, term_counts = np.unique(np.repeat(keys, term_counts), return_counts=True)
    word_rows = keys >> 32
    hashed_words = keys & 0xFFFFFFFF
    num_words = np.bincount(word_rows, term_counts, num_docs)

    stat_indices = 1 + np.arange(_NUM_STATISTICS) * (1 + _NUM_BINS)
    bins = 1 + np.minimum((statistics * _NUM_BINS).astype(np.int64), _NUM_BINS - 1)
    stat_rows = np.repeat(np.arange(num_docs), _NUM_STATISTICS)
    counts, token_codes, tokens = dictionary_encode_lists(docs["metadata"])
    feature_groups = [
        (np.arange(num_docs), 0, 1.0),
        (stat_rows, np.tile(stat_indices, num_docs), statistics.ravel()),
        (stat_rows, (stat_indices + bins).ravel(), 0.5),
        (expand_counts(counts)[0], _hash_tokens(tokens, buckets)[token_codes], 0.5),
        (word_rows, hashed_words, np.sqrt(term_counts / num_words[word_rows])),
    ]
    columns = zip(
        *(np.broadcast_arrays(*group) for group in feature_groups), strict=True
    )
    rows, features, values = map(np.concatenate, columns)
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        np.bincount(rows), features[order].astype("i4"), values[order].astype("f4")
    )


def _compute_text_statistics(
    texts: pa.Array, word_rows: np.ndarray, term_counts: np.ndarray
) -> np.ndarray:
    """Compute character, word and line statistics for each text, scaled to [0, 1]."""
    num_docs = len(texts)
    data, offsets = to_byte_buffers(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    num_bytes = np.maximum(np.diff(offsets), 1)
    class_ratios = [
        byte_counts[:, list(chars.encode())].sum(axis=1) / num_bytes
        for chars in _CHARACTER_CLASSES
    ]

    num_words = np.maximum(np.bincount(word_rows, term_counts, num_docs), 1)
    max_repeats = np.zeros(num_docs, np.int64)
    np.maximum.at(max_repeats, word_rows, term_counts - 1)
    line_rows, _, line_counts = _count_terms(
        *dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    )
    num_lines = np.maximum(np.bincount(line_rows, line_counts, num_docs), 1)
    statistics = [
        *np.sqrt(class_ratios),
        np.sqrt(byte_counts[:, 128:].sum(axis=1) / num_bytes),
        np.log2(num_words) / 16,
        np.log2(num_bytes / num_words) / 5,
        np.log2(num_words / num_lines) / 10,
        np.bincount(word_rows, term_counts - 1, num_docs) / num_words,
        max_repeats / num_words,
        np.bincount(line_rows, line_counts - 1, num_docs) / num_lines,
    ]
    return np.clip(np.column_stack(statistics), 0, 1)


def _count_terms(
    list_lengths: np.ndarray, codes: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the row index, code and frequency of each distinct non-empty term in each list."""
    non_empty = pc.binary_length(vocabulary).to_numpy()[codes] > 0
    keys, term_counts = np.unique(
        (expand_counts(list_lengths)[0] << 32 | codes)[non_empty], return_counts=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, term_counts


def _hash_tokens(tokens: pa.Array, buckets: int) -> np.ndarray:
    encoded = tokens.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return (
        _HASHED_FEATURE_OFFSET
        + np.fromiter(map(xxh32_intdigest, encoded), np.int64) % buckets
    )


def _metadata_tokens(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Build one token per metadata column. Each contains a space, so it can never equal a word."""
    tokens = []
    for name in columns:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.rint(F.asinh(value))
        tokens.append(F.concat_ws(" ", F.lit(f"{name} is"), value.cast("string")))
    return F.array(*tokens).cast("array<string>").alias("metadata")
