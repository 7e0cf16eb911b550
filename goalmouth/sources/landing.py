"""Read and write the landing folder, which holds one JSON document per match, team or player.

    matches/match_7.json    teams/team_7.json    players/player_7.json    matches/packed/*.json

Daily downloads arrive as individual files. Bulk input is packed into JSON Lines files by Spark's
built-in writer to avoid the overhead of writing and listing many small files.

Both layouts are represented as rows of ``file_id``, ``batch_date``, ``path`` and ``content``, which
is also the schema of a packed line. ``file_id`` orders the downloads. For an individual file it is
the version in a name such as ``match_7.v31.json``, falling back to the modification time.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goalmouth.functions.json_records import (
    explode_records,
    quote_number,
    with_json_records,
)
from goalmouth.functions.json_values import with_columns_computed_once
from goalmouth.functions.kickoff import kickoff_date
from goalmouth.schemas import DOCUMENT_SCHEMAS, FEED_SCHEMAS
from goalmouth.session import run_concurrently
from goalmouth.sources.filesystem import Folder
from goalmouth.sources.scratch import temporary_table
from goalmouth.sources.tables import (
    COMPRESSED_JSON_OPTIONS,
    create_empty_df,
    read_table,
    write_table,
)

_LOADABLE_PATH_PATTERN = rf"\A({'|'.join(DOCUMENT_SCHEMAS)})/[^/]*\.json\z"
_FILE_VERSION_PATTERN = r"\.v(-?[0-9]+)\.json\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

# String fields that the feed sometimes sends as numbers.
_QUOTED_NUMBER_FIELDS = {"teams": "founded", "players": "(?:height|weight)"}

# PyArrow file system types where writes are atomic: a file is visible only once complete.
_OBJECT_STORES = ("s3", "gcs")


def extract_subfolder(path_col: str = "path") -> Column:
    """Extract ``matches``, ``teams`` or ``players`` from a path, or null if it isn't loadable."""
    return F.nullif(F.regexp_extract(path_col, _LOADABLE_PATH_PATTERN, 1), F.lit(""))


def read_files(spark: SparkSession, folder: str, subfolder: str) -> DataFrame:
    """Read a subfolder's individual and packed files. Return no rows if it is missing or empty."""
    path = f"{folder}/{subfolder}"
    if not Folder(spark, path).exists():
        return create_empty_df(spark, FEED_SCHEMAS["landed_files"])
    raw_files = spark.read.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter="*.json"
    )
    return _as_landed_files(raw_files, subfolder).unionByName(
        _read_packed(spark, f"{path}/packed")
    )


def _read_packed(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, FEED_SCHEMAS["landed_files"], "json")


def stream_files(spark: SparkSession, folder: str, subfolder: str) -> DataFrame:
    """Stream a subfolder's individual files, reading each file once."""
    path = f"{folder}/{subfolder}"
    raw_files = spark.readStream.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter="*.json"
    )
    return _as_landed_files(raw_files, subfolder)


def _as_landed_files(raw_files: DataFrame, subfolder: str) -> DataFrame:
    version = F.regexp_extract("path", _FILE_VERSION_PATTERN, 1).try_cast("long")
    return raw_files.withColumn("modified", F.unix_seconds("modificationTime")).select(
        F.coalesce(version, F.unix_micros("modificationTime")).alias("file_id"),
        kickoff_date("modified").alias("batch_date"),
        F.concat(F.lit(f"{subfolder}/"), F.substring_index("path", "/", -1)).alias(
            "path"
        ),
        F.col("content").cast("string").alias("content"),
    )


def parse_files(
    files: DataFrame, subfolder: str, schema: StructType | None = None
) -> DataFrame:
    """Parse a subfolder's files into records with ``file_id``, ``batch_date`` and ``record_no``.

    A record is an object with an integer id, at the root of a file or in a root array. Malformed
    JSON yields no records. Keys outside ``schema`` (by default, the subfolder's) are ignored.
    """
    files = files.filter(extract_subfolder() == subfolder)
    if subfolder in _QUOTED_NUMBER_FIELDS:
        quoted = with_columns_computed_once(
            files, quoted=quote_number("content", _QUOTED_NUMBER_FIELDS[subfolder])
        )
        files = quoted.withColumn("content", F.col("quoted"))
    parsed = with_json_records(files, "content", schema or DOCUMENT_SCHEMAS[subfolder])
    return explode_records(parsed, "file_id", "batch_date")


def scan_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per match document in a landing folder, including its nested goals."""
    return parse_files(read_files(spark, folder, "matches"), "matches")


def scan_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per team document in a landing folder."""
    return parse_files(read_files(spark, folder, "teams"), "teams")


def scan_players(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per season from the player documents in a landing folder."""
    return parse_files(read_files(spark, folder, "players"), "players")


def pack_files(
    files: DataFrame, folder: str, subfolders: Sequence[str], compressed: bool = False
) -> None:
    """Upsert files by path into the packed JSON Lines files of the given subfolders.

    A path may occur several times in ``files``; all those versions are kept. Set ``compressed``
    to write gzip output, which is decompressed transparently on read.
    """
    spark = files.sparkSession
    schema = FEED_SCHEMAS["landed_files"]
    options = COMPRESSED_JSON_OPTIONS if compressed else None

    def pack_subfolder(subfolder: str) -> None:
        path = f"{folder}/{subfolder}/packed"
        new_files = files.filter(extract_subfolder() == subfolder).select(*schema.names)
        # Creating an empty subfolder would make the next load truncate its dimension table.
        if new_files.isEmpty():
            return
        if not Folder(spark, path).has_data():
            write_table(new_files, path, "append", file_format="json", options=options)
            return
        unchanged_files = _read_packed(spark, path).join(new_files, "path", "left_anti")
        with temporary_table(
            unchanged_files.unionByName(new_files).select(*schema.names)
        ) as merged:
            write_table(merged, path, "overwrite", file_format="json", options=options)

    run_concurrently(
        spark, [partial(pack_subfolder, subfolder) for subfolder in subfolders]
    )


def land_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``content`` as UTF-8 to its unique relative ``path``, using all cores.

    This is for tools that need one file per document; Spark's built-in writers cannot set file
    names. Where writes are not atomic, each file is written to a hidden temporary path and then
    renamed, so a failed or retried task never leaves a partial document.
    """
    spark = files.sparkSession
    uri = re.sub(r"^s3[an]:", "s3:", Folder(spark, folder).uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(uri)
        attempt_id, created_dirs = uuid.uuid4().hex, set()
        has_atomic_writes = filesystem.type_name in _OBJECT_STORES
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                target_path = f"{root}/{path}"
                parent = target_path.rpartition("/")[0]
                if parent not in created_dirs:
                    filesystem.create_dir(parent)
                    created_dirs.add(parent)
                write_path = (
                    target_path if has_atomic_writes else f"{parent}/.{attempt_id}"
                )
                with filesystem.open_output_stream(
                    write_path, compression=None
                ) as stream:
                    stream.write(content.as_py() or b"")
                if not has_atomic_writes:
                    filesystem.move(write_path, target_path)
            yield pa.record_batch({"files": [batch.num_rows]})

    encoded = files.select("path", F.col("content").cast("binary").alias("content"))
    repartitioned = encoded.repartition(spark.sparkContext.defaultParallelism, "path")
    repartitioned.mapInArrow(write_partition, "files long").write.format("noop").mode(
        "append"
    ).save()
