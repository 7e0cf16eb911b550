"""Shared corpus helpers for the document schema, the holdout split and bounded sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmouth.operators.versions import first_per_key


def text_or_empty(text_col: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def valid_utf8_text(text_col: str = "text") -> Column:
    """Return the full text with invalid UTF-8 replaced by U+FFFD, for operators that decode it."""
    return F.make_valid_utf8(text_or_empty(text_col))


def documents(
    df: DataFrame, *extra_cols: Column | str, readable: bool = False
) -> DataFrame:
    """Select ``doc_id``, ``text`` and any ``extra_cols`` from the rows with a non-null id."""
    text = valid_utf8_text() if readable else text_or_empty()
    df = df.filter(F.col("doc_id").isNotNull())
    return df.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


def is_held_out(num_folds: int = 3) -> Column:
    """Return whether a document is in the holdout fold, which must be excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 1


def bounded_sample(
    df: DataFrame, key_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest key hashes, regardless of partitioning.

    A hash threshold first filters the input to about twice that many rows, so the final task
    doesn't receive ``max_rows`` rows from every partition.
    """
    key_hash = F.xxhash64(F.lit(seed), key_col)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key_col)
        .limit(max_rows)
    )


def filter_documents_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each ``doc_id`` in ``ids_df``.

    Rows with the same id are deduplicated by keeping one whose text sorts first.
    """
    return _join_and_deduplicate(docs, ids_df.select("doc_id"), "left_semi").select(
        "document.*"
    )


def replicate_documents(docs: DataFrame, copy_counts_df: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` by id and repeat each row ``copies`` times, per ``copy_counts_df``.

    Rows are sorted by hash within each partition so that packing doesn't place copies together.
    """
    selected_df = _join_and_deduplicate(
        docs, copy_counts_df.filter("copies > 0").select("doc_id", "copies"), "inner"
    )
    replicated_df = selected_df.selectExpr("*", "explode(sequence(1, copies)) AS copy")
    return replicated_df.sortWithinPartitions(F.xxhash64("doc_id", "copy")).select(
        "document.*"
    )


def _join_and_deduplicate(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    keyed_df = docs.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("document")
    )
    return first_per_key(
        keyed_df.join(ids_df, "doc_id", how), ["doc_id"], ["document.text"]
    )
