"""Star schema storage: five plain Parquet tables under one root directory.

``matches`` and ``goals`` are partitioned by kickoff month, so date range reads can prune
partitions. Every table is further partitioned into *segments*. A segment is the output of one task
in one load, so its size does not grow with the month, and a correction rewrites only the segments
that contain the affected rows. Every file is sorted by its table's primary key.
"""

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from goalmouth.functions.kickoff import month_label
from goalmouth.schemas import PRIMARY_KEYS, STAR_TABLE_SCHEMAS, STORED_TABLE_SCHEMAS
from goalmouth.session import run_concurrently, settings
from goalmouth.sources.filesystem import Folder
from goalmouth.sources.scratch import create_scratch_folder
from goalmouth.sources.tables import (
    COMPRESSED_PARQUET_OPTIONS,
    SMALL_PARTITION_SETTINGS,
    WriteMode,
    create_empty_df,
    read_table,
    write_without_shuffle,
    write_table,
)
from goalmouth.star.journal import Journal

MONTH_COLUMN = "kickoff_month"
SEGMENT_COLUMN = "segment"
UNDATED_PARTITION = "undated"
MONTHLY_TABLES = ("matches", "goals")


def month_partition() -> Column:
    """Derive the month partition value from ``date_unix``."""
    return F.coalesce(month_label(), F.lit(UNDATED_PARTITION))


def months_of(rows: DataFrame) -> list[str]:
    """Collect the sorted, distinct month partitions of ``rows`` (at most twelve per year)."""
    return sorted(row[0] for row in rows.select(month_partition()).distinct().collect())


def partition_columns(table: str) -> list[str]:
    """Return a table's partition columns, which together identify a segment."""
    return (
        [MONTH_COLUMN, SEGMENT_COLUMN] if table in MONTHLY_TABLES else [SEGMENT_COLUMN]
    )


def select_stored_columns(table: str, rows: DataFrame) -> DataFrame:
    """Select a table's stored columns, plus the month for monthly tables, without a segment."""
    if "batch_date" not in rows.columns:
        rows = rows.withColumn("batch_date", F.lit(None).cast("date"))
    rows = rows.selectExpr(*STORED_TABLE_SCHEMAS[table].names)
    return (
        rows.withColumn(MONTH_COLUMN, month_partition())
        if table in MONTHLY_TABLES
        else rows
    )


def generate_segment_name() -> Column:
    """Generate a unique segment name for each Spark partition."""
    return F.format_string(f"{uuid4().hex}-%d", F.spark_partition_id())


def assign_new_segments(table: str, rows: DataFrame) -> DataFrame:
    """Select a table's stored columns and assign the rows to new segments."""
    rows = select_stored_columns(table, rows)
    if table in MONTHLY_TABLES:
        # Rebalance to keep each small month in one task and split large ones across tasks.
        rows = rows.hint("rebalance", MONTH_COLUMN)
    return rows.withColumn(SEGMENT_COLUMN, generate_segment_name())


class StarStore:
    """Reads and writes individual tables. Multi-table changes are handled by ``plans.load``."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Open the store at ``root``, or create one in the shared scratch directory."""
        self.spark = spark
        self.root = str(root or create_scratch_folder(spark, "star"))
        self.journal = Journal(spark, f"{self.root}/_journal")

    def path(self, table: str) -> str:
        """Return the path of a table's directory."""
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """Return whether any data has been written to a table."""
        return Folder(self.spark, self.path(table)).has_data()

    def read(self, table: str) -> DataFrame:
        """Read a table's documented columns. The result is empty if it was never written."""
        return self.read_stored(table).selectExpr(*STAR_TABLE_SCHEMAS[table].names)

    def read_stored(self, table: str) -> DataFrame:
        """Read a table, including any lineage and partition columns."""
        partition_fields = [
            StructField(name, StringType()) for name in partition_columns(table)
        ]
        schema = StructType([*STORED_TABLE_SCHEMAS[table], *partition_fields])
        return read_table(self.spark, self.path(table), schema)

    def read_months(self, table: str, months: Sequence[str]) -> DataFrame:
        """Read the stored rows for the given ``YYYY-MM`` months, pruning all other partitions."""
        return (
            self.read_stored(table)
            .filter(F.col(MONTH_COLUMN).isin(*months))
            .drop(MONTH_COLUMN, SEGMENT_COLUMN)
        )

    def read_files(self, table: str) -> DataFrame:
        """Return the ``file_path``, ``file_size`` and month, if any, of each non-empty file."""
        rows = self.read_stored(table)
        month_cols = partition_columns(table)[:-1]
        if not self.exists(table):
            return rows.selectExpr(*month_cols, "'' AS file_path", "0L AS file_size")
        return rows.select(
            *month_cols, "_metadata.file_path", "_metadata.file_size"
        ).distinct()

    def append(self, table: str, rows: DataFrame) -> None:
        """Append rows as new files. Rows that already have a segment are not shuffled."""
        segmented = (
            rows if SEGMENT_COLUMN in rows.columns else assign_new_segments(table, rows)
        )
        self._write(table, segmented, "append")

    def overwrite(self, table: str, rows: DataFrame) -> None:
        """Overwrite the whole table. ``rows`` must not be derived from the table itself."""
        self._write(table, assign_new_segments(table, rows), "overwrite")

    def replace_month(self, table: str, month: str, rows: DataFrame) -> None:
        """Overwrite one month partition with ``rows``, written as new segments."""
        rows = assign_new_segments(table, rows).drop(MONTH_COLUMN)
        path = f"{self.path(table)}/{MONTH_COLUMN}={month}"
        order = [PRIMARY_KEYS[table]]
        write_without_shuffle(
            rows,
            path,
            "overwrite",
            [SEGMENT_COLUMN],
            order=order,
            options=COMPRESSED_PARQUET_OPTIONS,
        )

    def replace_segments(
        self, table: str, rows: DataFrame, stale_segments: DataFrame
    ) -> None:
        """Overwrite the segments present in ``rows`` and truncate the remaining ``stale_segments``.

        The write does not shuffle, so ``rows`` should already be partitioned by segment.
        """
        partition_cols = partition_columns(table)
        self._write(table, rows, "replace_partitions")

        def truncate(segment: Row) -> None:
            path = "/".join(
                [
                    self.path(table),
                    *(f"{name}={segment[name]}" for name in partition_cols),
                ]
            )
            write_table(
                create_empty_df(self.spark, STORED_TABLE_SCHEMAS[table]),
                path,
                "overwrite",
            )

        to_truncate = stale_segments.join(
            rows.select(*partition_cols).distinct(), partition_cols, "left_anti"
        )
        run_concurrently(
            self.spark,
            [partial(truncate, segment) for segment in to_truncate.collect()],
        )

    def _write(self, table: str, rows: DataFrame, mode: WriteMode) -> None:
        path = self.path(table)
        partition_cols = partition_columns(table)
        order = [PRIMARY_KEYS[table]]
        with settings(
            self.spark, SMALL_PARTITION_SETTINGS if table in MONTHLY_TABLES else {}
        ):
            write_without_shuffle(
                rows,
                path,
                mode,
                partition_cols,
                order=order,
                options=COMPRESSED_PARQUET_OPTIONS,
            )
