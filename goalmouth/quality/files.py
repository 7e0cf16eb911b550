"""Pre-load validation and schema drift detection for landed files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalmouth.functions.json_records import with_json_records
from goalmouth.functions.json_values import (
    is_object,
    json_type,
    records,
    with_json_variants,
)
from goalmouth.operators.joins import lookup_join
from goalmouth.schemas import ID_ONLY_SCHEMA
from goalmouth.sources.landing import extract_subfolder
from goalmouth.sources.scratch import materialize
from goalmouth.sources.tables import write_table

QUARANTINE_VERDICTS = ("empty", "malformed", "no_records")


def classify_files(files: DataFrame) -> DataFrame:
    """Add each file's ``verdict`` and its count of loadable ``records``."""
    is_ignored = extract_subfolder().isNull()
    record_count = F.expr("coalesce(array_size(array_compact(records.id)), 0)")
    verdict = (
        F.when(is_ignored, "ignored")
        .when(
            F.col("content").isNull() | ~F.col("content").rlike(r"[^ \t\r\n]"), "empty"
        )
        .when(~F.col("valid_json"), "malformed")
        .when(F.col("records") == 0, "no_records")
        .otherwise("ok")
    )
    return (
        with_json_records(files, "content", ID_ONLY_SCHEMA)
        .withColumn("records", F.when(is_ignored, 0).otherwise(record_count))
        .withColumn("verdict", verdict)
        .drop("in_array", "valid_json")
    )


def validate_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Classify files, copy invalid ones to a quarantine table, and return a per-file report.

    A file is ``superseded`` if a newer valid file has the same path.
    """
    is_invalid = F.col("verdict").isin(*QUARANTINE_VERDICTS)
    classified = materialize(
        classify_files(files).withColumn(
            "content", F.when(is_invalid, F.col("content"))
        )
    )
    invalid_files = classified.filter(is_invalid).drop("records").hint("rebalance")
    write_table(invalid_files, quarantine_path, "overwrite")
    valid_files = classified.filter("verdict = 'ok'")
    latest_file_ids = valid_files.groupBy("path").agg(F.max("file_id").alias("newest"))
    return lookup_join(classified, latest_file_ids, ["path"]).selectExpr(
        "file_id",
        "path",
        "verdict",
        "records",
        "coalesce(newest > file_id, false) AS superseded",
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report the frequency and batch date range of each top-level key and JSON type per folder."""
    with_folder = files.withColumn("folder", extract_subfolder()).filter(
        "folder IS NOT NULL"
    )
    exploded_fields = F.posexplode_outer(F.col("document").cast("map<string, variant>"))
    field_stats = (
        with_json_variants(with_folder, "content", root="$")
        .select("folder", "batch_date", F.explode(records("root")).alias("document"))
        .filter(is_object("document"))
        .select(
            "folder", "batch_date", exploded_fields.alias("index", "field", "value")
        )
        .groupBy("folder", "field", json_type("value").alias("json_type"))
        .agg(
            F.count("*").alias("documents"),
            # Counting each document at its first key gives the folder's total in the same pass.
            F.count_if(F.zeroifnull("index") == 0).alias("opened"),
            F.min("batch_date").alias("first_batch"),
            F.max("batch_date").alias("last_batch"),
        )
    )
    share = F.col("documents") / F.sum("opened").over(Window.partitionBy("folder"))
    return (
        field_stats.withColumn("share", share)
        .filter("field IS NOT NULL")
        .select(
            "folder",
            "field",
            "json_type",
            "documents",
            "share",
            "first_batch",
            "last_batch",
        )
    )
