"""Many-to-one joins that are robust to skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension that has one row per key.

    No broadcast hint is set. Spark broadcasts a side that it measures to be small; otherwise
    adaptive query execution splits skewed partitions across several tasks. That only works when
    both sides come directly from a shuffle, and a dimension that was just grouped by the join key
    would skip its shuffle. Adding a derived routing column to the join keys forces that shuffle.

    Facts with a null key never match, so they are salted with the ``spread_nulls_by`` column if one
    is given.
    """
    fact_route = f"hash({', '.join(keys)})"
    # Cast to the fact key types, since equal numbers only hash the same if their types match.
    fact_types = dict(facts.dtypes)
    dim_route = (
        f"hash({', '.join(f'try_cast({key} AS {fact_types[key]})' for key in keys)})"
    )
    if spread_nulls_by is not None:
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        fact_route = f"if({has_null_key}, hash({spread_nulls_by}), {fact_route})"
    return (
        facts.selectExpr("*", f"{fact_route} AS _route")
        .join(
            dimension.selectExpr("*", f"{dim_route} AS _route"), [*keys, "_route"], how
        )
        .drop("_route")
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key appears in ``keys_df``, using a null-safe semi join."""
    keys_df = keys_df.select(*[F.col(key).alias(f"_wanted_{key}") for key in keys])
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_wanted_{key}")) for key in keys]
    return df.join(keys_df, join_conditions, "left_semi")


def key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a range predicate that covers every value of ``key`` in ``keys_df``.

    The predicate can be pushed down to a Parquet scan. If the table is sorted by the key, the scan
    skips data outside the range.
    """
    column = F.col(key)
    min_key, max_key, num_nulls = keys_df.agg(
        F.min(key), F.max(key), F.count_if(column.isNull())
    ).first()
    in_range = column.between(min_key, max_key)
    return in_range | column.isNull() if num_nulls else in_range
