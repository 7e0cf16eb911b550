"""Parquet and JSON Lines table I/O: reads with explicit schemas, and partitioned writes."""

import secrets
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goalmouth.schemas import FEED_SCHEMAS
from goalmouth.session import settings
from goalmouth.sources.filesystem import Folder

WriteMode = Literal["append", "overwrite", "replace_partitions"]

# File creation has a fixed overhead, so spread small partitions across all cores.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}

# Bulk write options. Gzip files are not splittable, so cap the number of records per file.
COMPRESSED_JSON_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "20000"}
COMPRESSED_PARQUET_OPTIONS = {"compression": "zstd"}

# Hadoop commits all completed task output under the job attempt ID, which is otherwise always 0.
# A unique ID per append avoids committing leftover output from a killed job.
_JOB_ATTEMPT_KEY = "mapreduce.job.application.attempt.id"


def read_feed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed table from the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(FEED_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    columns = [
        F.expr(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`")
        for f in schema
    ]
    return spark.range(0).filter("false").select(*columns)


def read_table(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a table, returning an empty DataFrame if it has no data yet."""
    if not Folder(spark, path).has_data():
        return create_empty_df(spark, schema)
    # Spark would otherwise launch one file listing task per partition directory.
    listing_tasks = str(spark.sparkContext.defaultParallelism)
    conf = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks}
    with settings(spark, conf):
        return spark.read.schema(schema).format(file_format).load(path)


def write_table(
    rows: DataFrame,
    path: str,
    mode: WriteMode,
    partition: str | None = None,
    file_format: str = "parquet",
    order: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write rows partitioned by ``partition``, with each file sorted by ``order``.

    ``overwrite`` replaces the whole table. ``replace_partitions`` uses dynamic partition overwrite
    to replace only the partitions present in ``rows``.
    """
    partition_cols = [partition] if partition else []
    if partition:
        # Rebalance to write one file per small partition and split large ones across tasks.
        rows = rows.hint("rebalance", partition)
    with settings(rows.sparkSession, SMALL_PARTITION_SETTINGS if partition else {}):
        write_without_shuffle(
            rows, path, mode, partition_cols, file_format, order, options
        )


def write_without_shuffle(
    rows: DataFrame,
    path: str,
    mode: WriteMode,
    partition_cols: Sequence[str],
    file_format: str = "parquet",
    order: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write rows like ``write_table``, but with multiple ``partition_cols`` and no shuffle."""
    if order:
        rows = rows.sortWithinPartitions(*partition_cols, *order)
    writer = (
        rows.write.format(file_format)
        .options(**(options or {}))
        .partitionBy(*partition_cols)
    )
    if mode == "append":
        writer = writer.option(_JOB_ATTEMPT_KEY, secrets.randbits(31))
    if mode != "replace_partitions":
        writer = writer.mode(mode).option("partitionOverwriteMode", "static")
    elif Folder(rows.sparkSession, path).exists():
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.save(path)
