"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from goalmouth.operators.ranking import top_k_per_group


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the entire first row per key, ordered by SQL sort expressions such as ``"age DESC"``.

    At most one row per key and input partition is shuffled, regardless of the number of versions.
    Columns that are unused downstream are pruned from the scan.
    """
    return top_k_per_group(df, keys, order_by, 1, "_version").drop("_version")


def latest_first_order(documents: DataFrame) -> list[str]:
    """Return sort expressions that put the most recently downloaded record first.

    Sorts by ``record_id``, then by position (``record_no``) for downloads with multiple records.
    """
    return [
        f"{name} DESC"
        for name in ("record_id", "record_no")
        if name in documents.columns
    ]
