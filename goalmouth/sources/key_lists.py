"""Single-column CSV lists of the team and player ids to fetch documents for.

A key list folder has the subfolders ``teams`` and ``players``, each with any number of CSV files.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from goalmouth.functions.text import parse_id
from goalmouth.session import run_concurrently
from goalmouth.sources.filesystem import Folder
from goalmouth.sources.tables import create_empty_df

# CSV header for each kind of key list.
HEADERS = {"team": "teamID", "player": "player_id"}


def scan_key_list(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read ``kind`` and ``id`` from a manually maintained key list, dropping invalid ids."""
    schema = StructType().add(HEADERS[kind], StringType())
    if Folder(spark, path).exists():
        lines = spark.read.schema(schema).csv(path, header=True, mode="DROPMALFORMED")
    else:
        lines = create_empty_df(spark, schema)
    keys = lines.select(F.lit(kind).alias("kind"), parse_id(HEADERS[kind]).alias("id"))
    return keys.filter("id IS NOT NULL")


def read_key_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read the distinct ``kind`` and ``id`` pairs from all key lists in a folder."""
    key_lists = [scan_key_list(spark, f"{folder}/{kind}s", kind) for kind in HEADERS]
    return reduce(DataFrame.unionByName, key_lists).distinct()


def write_key_lists(keys: DataFrame, folder: str) -> None:
    """Write ``kind`` and ``id`` rows to a key list folder, overwriting any existing lists."""

    def write_key_list(kind: str) -> None:
        ids = keys.filter(F.col("kind") == kind).select(
            F.col("id").alias(HEADERS[kind])
        )
        writer = ids.write.options(
            ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
        )
        writer.csv(f"{folder}/{kind}s", mode="overwrite", header=True)

    run_concurrently(
        keys.sparkSession, [partial(write_key_list, kind) for kind in HEADERS]
    )


def restore_key_lists(key_lines: DataFrame, folder: str) -> None:
    """Rebuild a key list folder from a table of raw lines, preserving invalid ids."""
    entries = key_lines.filter((F.col("line_no") > 1) & ~F.col("line").rlike(r"[\r\n]"))
    write_key_lists(entries.select("kind", F.col("line").alias("id")), folder)


def parse_key_lines(key_lines: DataFrame) -> DataFrame:
    """Parse ``kind`` and ``id`` from a table of raw lines, dropping headers and invalid ids."""
    return (
        key_lines.filter(F.col("kind").isin(*HEADERS) & (F.col("line_no") > 1))
        .select("kind", parse_id("line").alias("id"))
        .filter("id IS NOT NULL")
    )
