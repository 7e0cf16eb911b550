"""Skew-tolerant window operators, for keys with too many rows for a single task.

A standard window shuffles all rows of a key to one task. These operators split each key's rows into
blocks, process the blocks in parallel, and combine only the boundary rows or aggregates of each
block. ``block`` must be non-decreasing in the sort order; ``assign_range_blocks`` derives one from
the data distribution. Results are exact regardless of the block boundaries.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from goalmouth.sources.scratch import materialize


def assign_range_blocks(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by the key and all sort columns, and add the partition id as ``block``.

    The task-sized ranges come from a sample, so a key is split where it has too many rows and most
    keys fall in a single block. The result is materialized to keep the ranges stable across reads.
    """
    partitioned = df.repartitionByRange(key, *order_by)
    return materialize(partitioned.withColumn("block", F.spark_partition_id()))


def _frame_through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _frame_before_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_lookback_columns(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    block: Column,
    max_lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add new window columns that depend on at most ``max_lookback`` preceding rows of the key.

    ``build_columns`` builds them from an ordered window. Only the first rows of a block look back
    across its boundary, and they only need the last rows of earlier blocks.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy(*order_by)
    with_blocks = df.withColumn("_block", block).withColumns(
        {
            "_opens": F.row_number().over(block_window) <= max_lookback,
            "_closes": F.lead("_block", max_lookback).over(block_window).isNull(),
        }
    )
    interior_rows = with_blocks.withColumns(build_columns(block_window)).filter(
        "NOT _opens"
    )
    leading_rows = (
        with_blocks.filter("_opens OR _closes")
        .withColumns(build_columns(key_window))
        .filter("_opens")
    )
    return interior_rows.unionByName(leading_rows).drop("_block", "_opens", "_closes")


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    block: Column,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Add ``<column>_before``, a running aggregate over the key's preceding rows (null if none).

    Each aggregate must be ``F.sum`` or ``F.max``.
    """
    block_window = _frame_before_current_row(
        Window.partitionBy(key, "_block").orderBy(*order_by)
    )
    key_window = _frame_before_current_row(Window.partitionBy(key).orderBy("_block"))
    with_blocks = df.withColumn("_block", block)
    block_stats = with_blocks.groupBy(key, "_block").agg(
        *[agg_fn(name).alias(name) for name, agg_fn in aggregates.items()]
    )
    prior_block_aggs = {
        f"{name}_before": agg_fn(name).over(key_window)
        for name, agg_fn in aggregates.items()
    }

    def merge_partial_aggregates(name: str) -> Column:
        prior_agg = F.col(f"{name}_before")
        local_agg = aggregates[name](name).over(block_window)
        merged = (
            prior_agg + local_agg
            if aggregates[name] is F.sum
            else F.greatest(prior_agg, local_agg)
        )
        return F.coalesce(merged, prior_agg, local_agg)

    return (
        with_blocks.join(
            block_stats.withColumns(prior_block_aggs).drop(*aggregates), [key, "_block"]
        )
        .withColumns(
            {f"{name}_before": merge_partial_aggregates(name) for name in aggregates}
        )
        .drop("_block")
    )


def compute_streaks(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    block: Column,
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Compute the streak lengths ``longest_<name>`` and ``current_<name>`` per key and condition."""
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy("_block")
    position = F.col("_position")
    block_size = F.col("_size")
    offset = F.col("_offset")

    row_cols = {}
    block_aggs = []
    boundary_cols = {}
    key_aggs = []
    for name, condition in conditions.items():
        # Length of the streak ending at each row, counted within its own block.
        streak_length = F.col(f"_run_{name}")
        last_break = F.max(F.when(condition, 0).otherwise(position)).over(
            _frame_through_current_row(block_window)
        )
        row_cols[f"_run_{name}"] = position - last_break
        block_aggs += [
            F.max(streak_length).alias(f"_best_{name}"),
            F.count_if(streak_length == position).alias(f"_opening_{name}"),
            F.max(F.when(streak_length == 0, position)).alias(f"_break_{name}"),
        ]
        # A block's leading streak extends back to the last break in any earlier block.
        break_position = offset + F.col(f"_break_{name}")
        carryover_length = offset - F.zeroifnull(
            F.max(break_position).over(_frame_before_current_row(key_window))
        )
        boundary_cols[f"_joined_{name}"] = carryover_length + F.col(f"_opening_{name}")
        key_aggs += [
            F.max(F.greatest(f"_best_{name}", f"_joined_{name}")).alias(
                f"longest_{name}"
            ),
            (F.sum(block_size) - F.zeroifnull(F.max(break_position))).alias(
                f"current_{name}"
            ),
        ]

    return (
        df.withColumn("_block", block)
        .withColumn("_position", F.row_number().over(block_window))
        .withColumns(row_cols)
        .groupBy(key, "_block")
        .agg(F.count("*").alias("_size"), *block_aggs)
        .withColumn(
            "_offset",
            F.zeroifnull(F.sum(block_size).over(_frame_before_current_row(key_window))),
        )
        .withColumns(boundary_cols)
        .groupBy(key)
        .agg(*key_aggs)
    )


def find_value_runs(
    df: DataFrame, key: str, time_col: str, block: Column, value_col: str
) -> DataFrame:
    """Collapse each run of a key's consecutive rows with the same non-null value into one row.

    ``time_col`` must be unique within a key. Returns the key, a 1-based ``run_no``, the value,
    ``first_seen`` and ``last_seen``, and the ``next_value`` and ``next_seen`` of the following run.
    """
    block_window = Window.partitionBy(key, "_block").orderBy(time_col)
    key_window = Window.partitionBy(key).orderBy("_block")
    with_blocks = df.select(key, time_col, value_col, block.alias("_block")).withColumn(
        "_changed", F.col(value_col) != F.lag(value_col).over(block_window)
    )

    block_stats = (
        with_blocks.groupBy(key, "_block")
        .agg(
            F.min(time_col).alias("_first_time"),
            F.min_by(value_col, time_col).alias("_first_value"),
            F.max_by(value_col, time_col).alias("_last_value"),
            F.count_if("_changed").alias("_changes"),
            F.max(F.when(F.col("_changed"), F.col(time_col))).alias("_last_change"),
        )
        .withColumn(
            "_opens",
            ~F.lag("_last_value").over(key_window).eqNullSafe(F.col("_first_value")),
        )
    )
    new_run_flag = F.col("_opens").cast("int")
    new_run_start = F.when(F.col("_opens"), F.col("_first_time"))
    prior_run_count = F.zeroifnull(
        F.sum(F.col("_changes") + new_run_flag).over(
            _frame_before_current_row(key_window)
        )
    )
    prior_run_start = F.max(F.coalesce("_last_change", new_run_start)).over(
        _frame_before_current_row(key_window)
    )
    # For each block, find the run containing its first row, and the first row of the next block.
    block_boundaries = block_stats.select(
        key,
        "_block",
        (prior_run_count + new_run_flag).alias("_run_no"),
        F.coalesce(new_run_start, prior_run_start).alias("_run_start"),
        F.lead("_first_value").over(key_window).alias("_next_value"),
        F.lead("_first_time").over(key_window).alias("_next_time"),
    )

    last_change = F.max(F.when(F.col("_changed"), F.col(time_col))).over(
        _frame_through_current_row(block_window)
    )
    return (
        with_blocks.join(block_boundaries, [key, "_block"])
        .select(
            key,
            (
                F.col("_run_no")
                + F.count_if("_changed").over(_frame_through_current_row(block_window))
            ).alias("run_no"),
            value_col,
            F.coalesce(last_change, "_run_start").alias("first_seen"),
            F.col(time_col).alias("last_seen"),
            F.coalesce(F.lead(value_col).over(block_window), "_next_value").alias(
                "next_value"
            ),
            F.coalesce(F.lead(time_col).over(block_window), "_next_time").alias(
                "next_seen"
            ),
        )
        .filter(~F.col("next_value").eqNullSafe(F.col(value_col)))
    )
