"""Stage-level checkpointing, so that an interrupted job resumes after its last completed stage.

Spark recovers from lost executors, but scratch tables do not outlive the application. Each stage
attempt writes to a new directory, and a manifest pointing to it is written only on completion.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Sequence
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from goalmouth.sources.filesystem import Folder, OwnedFolder

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_with_checkpoints(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, work_dir: str
) -> DataFrame:
    """Apply named stages to ``documents.parquet``, skipping those that ``work_dir`` has finished.

    A result is used again only if it was made from the same input: the same files for the first
    stage, and the same stored result for any other. A change of a stage's code is not noticed;
    under a new name, it and all after it run again. Only one job at a time may use a folder.
    """
    source_path = f"{data_dir}/documents.parquet"
    work_folder = Folder(spark, work_dir)
    docs = spark.read.parquet(source_path)
    input_id = _fingerprint_files(spark, source_path)
    for name, stage in stages:
        manifest_name = (
            f"{name}-{hashlib.sha256(input_id.encode()).hexdigest()[:16]}.json"
        )
        has_checkpoint = work_folder.has(manifest_name)
        if not has_checkpoint:
            work_folder.write_note(
                manifest_name,
                json.dumps(
                    _write_checkpoint(stage(spark, docs, data_dir), work_folder, name)
                ),
            )
        manifest = json.loads(work_folder.read_note(manifest_name))
        input_id = manifest["folder"]
        schema = StructType.fromJson(manifest["schema"])
        docs = spark.read.schema(schema).parquet(f"{work_folder.path}/{input_id}")
        logger.info(
            "%s: %d rows%s",
            name,
            docs.count(),
            ", from an earlier run" * has_checkpoint,
        )
    return docs


def _fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a hash that changes when a file at or under ``path`` is added, removed or rewritten."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    return str(
        files.selectExpr("bit_xor(xxhash64(path, length, modificationTime))").first()[0]
    )


def _write_checkpoint(
    df: DataFrame, work_folder: Folder, stage_name: str
) -> dict[str, object]:
    attempt_folder = OwnedFolder(work_folder.spark, work_folder.path, stage_name)
    try:
        df.write.parquet(f"{attempt_folder.path}/rows")
    except Exception:
        attempt_folder.remove()
        raise
    return {
        "folder": f"{basename(attempt_folder.path)}/rows",
        "schema": df.schema.jsonValue(),
    }
