"""Intermediate tables, written to the cluster's shared storage so they survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from goalmouth.sources.filesystem import OwnedFolder
from goalmouth.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    configured_path = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if configured_path:
        return configured_path
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="goalmouth-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = OwnedFolder(spark, get_shared_root(spark), prefix)
    folder.remove_on_exit()
    return folder.path


def materialize(rows: DataFrame, partition: str | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, truncating the lineage.

    A written table gives the optimizer accurate size statistics, whereas a checkpoint's estimates
    compound across iterations. Filters on ``partition`` benefit from partition pruning.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession, "table"), partition
    )


def materialize_and_measure(
    rows: DataFrame, *agg_exprs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and also return named aggregates over them."""
    table = materialize(rows)
    return table, table.agg(*agg_exprs).first().asDict()


@contextmanager
def temporary_table(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so long-running jobs don't accumulate files."""
    folder = OwnedFolder(rows.sparkSession, get_shared_root(rows.sparkSession), "table")
    try:
        yield _write_and_read_back(rows, folder.path, options=options)
    finally:
        folder.remove()


def _write_and_read_back(
    rows: DataFrame,
    folder: str,
    partition: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    write_table(rows, f"{folder}/rows", "overwrite", partition, options=options)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
