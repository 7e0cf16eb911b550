"""A staging table of parsed match documents, with one replaceable partition per daily batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.operators.joins import lookup_join
from goalmouth.operators.versions import first_per_key, latest_first_order
from goalmouth.schemas import FEED_SCHEMAS
from goalmouth.sources.tables import read_table, write_table


def stage_runs(match_docs: DataFrame, path: str) -> None:
    """Overwrite only the daily partitions present in ``match_docs``, each with its latest run.

    Each run is deduplicated to the latest document per id. One document with a null id is kept, if
    there is any, so that a run with no matches still overwrites its partition.
    """
    latest_runs = match_docs.groupBy("batch_date").agg(F.max("run_no").alias("run_no"))
    run_docs = lookup_join(
        match_docs, latest_runs, ["batch_date", "run_no"], "left_semi"
    )
    deduplicated = first_per_key(
        run_docs, ["batch_date", "id"], latest_first_order(run_docs)
    )
    write_table(deduplicated, path, "replace_partitions", "batch_date")


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """Read the staged match documents for all days, excluding those with a null id."""
    return read_table(spark, path, FEED_SCHEMAS["match_docs"]).filter("id IS NOT NULL")
