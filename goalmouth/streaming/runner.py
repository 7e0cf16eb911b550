"""Helpers for reading streaming sources and for starting and backfilling streaming queries."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from goalmouth.schemas import FEED_SCHEMAS
from goalmouth.sources.scratch import create_scratch_folder
from goalmouth.sources.tables import COMPRESSED_JSON_OPTIONS


def stream_feed_table(
    spark: SparkSession, input_dir: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a feed table as a stream from a directory of Parquet or JSON Lines files."""
    return (
        spark.readStream.schema(FEED_SCHEMAS[table_name])
        .format(file_format)
        .load(input_dir)
    )


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that calls ``process_batch``, checkpointing under ``folder``.

    The query polls for input every ``trigger_interval``, such as ``"5 minutes"``. If omitted, it
    processes the data that has arrived since its last run and then stops. After a failure the last
    micro-batch is replayed with the same batch ID, so ``process_batch`` must be idempotent. Spark
    does not prune columns that ``process_batch`` leaves unused, so ``stream_df`` should contain
    only the required columns.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def replay(
    batches: Iterable[DataFrame],
    table_name: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    file_format: str = "parquet",
) -> None:
    """Backfill a query by appending one batch at a time and running to completion after each."""
    input_dir = None
    options = COMPRESSED_JSON_OPTIONS if file_format == "json" else {}
    for batch_df in batches:
        spark = batch_df.sparkSession
        input_dir = input_dir or create_scratch_folder(spark, "inbox")
        batch_df.write.mode("append").format(file_format).options(**options).save(
            input_dir
        )
        start_query(
            stream_feed_table(spark, input_dir, table_name, file_format)
        ).awaitTermination()
