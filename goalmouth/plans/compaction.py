"""Compaction of the small files produced by daily appends."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.plans.load import recover_pending_changes, rewrite_month, rewrite_table
from goalmouth.schemas import PRIMARY_KEYS, STAR_TABLE_SCHEMAS
from goalmouth.session import run_concurrently, settings
from goalmouth.sources.scratch import materialize_and_measure
from goalmouth.star.store import (
    MONTH_COLUMN,
    MONTHLY_TABLES,
    UNDATED_PARTITION,
    StarStore,
)

SMALL_FILE_BYTES = 16 * 2**20

# Target shuffle size per write task. The Parquet output is about a quarter of this size.
_COMPACTION_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "512m"}


def compact_store(store: StarStore) -> dict[str, tuple[int, int]]:
    """Compact all five tables and return each table's file count before and after."""

    def compact_monthly_table(table: str) -> tuple[int, int]:
        totals = compact(store, table).agg(F.sum("files_before"), F.sum("files_after"))
        return tuple(file_count or 0 for file_count in totals.first())

    return {
        table: (
            compact_monthly_table(table)
            if table in MONTHLY_TABLES
            else compact_dimension(store, table)
        )
        for table in STAR_TABLE_SCHEMAS
    }


def compact_dimension(
    store: StarStore, table: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> tuple[int, int]:
    """Compact ``time``, ``teams`` or ``players`` if most of its files are small.

    These tables are not partitioned by month and must be rewritten in full, so compaction is
    deferred until small files outnumber full-size ones. Rows are range-partitioned by primary key,
    which lets a load skip data outside its batch. Returns the file count before and after.
    """
    recover_pending_changes(store, [table])
    is_small = F.col("file_size") < small_file_bytes
    file_count, small_file_count = (
        store.read_files(table).agg(F.count("*"), F.count_if(is_small)).first()
    )
    if small_file_count <= max(file_count - small_file_count, 1):
        return file_count, file_count
    with settings(store.spark, _COMPACTION_SETTINGS):
        partitioned = store.read_stored(table).repartitionByRange(PRIMARY_KEYS[table])
        rewrite_table(store, table, partitioned)
    return file_count, store.read_files(table).count()


def count_files_per_month(
    store: StarStore, table: str, small_file_bytes: int
) -> DataFrame:
    """Count all files (``files``) and small files (``small``) in each month partition."""
    small_file_count = F.count_if(F.col("file_size") < small_file_bytes).alias("small")
    return (
        store.read_files(table)
        .groupBy(MONTH_COLUMN)
        .agg(F.count("*").alias("files"), small_file_count)
    )


def compact(
    store: StarStore, table: str, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact the month partitions of ``goals`` or ``matches`` that have multiple small files.

    Rows are copied to the journal before any file is replaced, so an interrupted run loses no data.
    Returns each month's ``files_before`` and ``files_after``.
    """
    recover_pending_changes(store)
    counts_before, metrics = materialize_and_measure(
        count_files_per_month(store, table, small_file_bytes),
        F.collect_set(F.when(F.col("small") > 1, F.col(MONTH_COLUMN))).alias("months"),
    )
    table_df = store.read_stored(table)
    rewrite_tasks = [
        partial(
            rewrite_month,
            store,
            table,
            month,
            table_df.filter(F.col(MONTH_COLUMN) == month),
        )
        for month in sorted(metrics["months"])
    ]
    with settings(store.spark, _COMPACTION_SETTINGS):
        run_concurrently(store.spark, rewrite_tasks)
    counts_after = (
        store.read_files(table)
        .groupBy(MONTH_COLUMN)
        .agg(F.count("*").alias("files_after"))
    )
    return counts_before.selectExpr(MONTH_COLUMN, "files AS files_before").join(
        counts_after, MONTH_COLUMN
    )


def compact_goal_history(store: StarStore) -> DataFrame:
    """Compact ``goals`` and return the goal, match and file counts per month."""
    file_counts = compact(store, "goals")
    monthly_stats = (
        store.read_stored("goals")
        .groupBy(MONTH_COLUMN)
        .agg(
            F.count("*").alias("goal_rows"),
            F.count_if(F.col("side") == "home").alias("home_goals"),
            F.count_distinct("match_id").alias("matches"),
        )
    )
    month = F.nullif(F.col(MONTH_COLUMN), F.lit(UNDATED_PARTITION))
    return (
        monthly_stats.join(file_counts, MONTH_COLUMN)
        .withColumn(MONTH_COLUMN, month)
        .withColumnRenamed(MONTH_COLUMN, "month")
    )
