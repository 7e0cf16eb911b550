"""Ranking and top-k operators that avoid sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalmouth.operators.joins import lookup_join


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows in the given order. Each partition emits at most ``k`` rows."""
    return df.orderBy(*order_by).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    ``order_by`` holds SQL sort expressions. Spark limits each group to ``k`` rows per partition
    before the shuffle.
    """
    window = f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(order_by)}"
    return df.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}").filter(
        f"{rank_col} <= {k:d}"
    )


def with_shared_rank(
    df: DataFrame, group_cols: Sequence[str], score_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Add the rank by descending ``score_cols`` within each group; ties share a rank.

    Scores must be non-null, and the first must be a count. Only a histogram of the distinct scores
    is sorted. It is bucketed by powers of two, and each bucket is sorted independently, with its
    ranks offset by the row counts of the higher buckets.
    """
    bucket = F.length(F.bin(score_cols[0]))
    histogram = df.groupBy(*group_cols, *score_cols).count().withColumn("_band", bucket)
    higher_bucket_counts = (
        histogram.groupBy(*group_cols, "_band")
        .agg(F.sum("count").alias("count"))
        .withColumn("_band", F.expr("explode(sequence(0, _band - 1))"))
    )
    preceding_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy(*[F.desc_nulls_first(score_col) for score_col in score_cols])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = (
        histogram.unionByName(higher_bucket_counts, allowMissingColumns=True)
        .select(
            *group_cols,
            *score_cols,
            (F.zeroifnull(F.sum("count").over(preceding_window)) + 1).alias(rank_col),
        )
        .filter(F.col(score_cols[0]).isNotNull())
    )
    return lookup_join(df, ranks, [*group_cols, *score_cols])
