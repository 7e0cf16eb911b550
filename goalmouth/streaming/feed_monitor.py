"""Monitor request quota usage and overdue match downloads from the feed's response stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalmouth.functions.kickoff import SECONDS_PER_HOUR, MICROS_PER_SECOND
from goalmouth.session import settings
from goalmouth.sources.responses import (
    MATCH,
    extract_match_occurrences,
    parse_envelopes,
)
from goalmouth.streaming.batch_table import BatchTable
from goalmouth.streaming.runner import start

HOURLY_QUOTA = 180
FETCH_DEADLINE_SECONDS = SECONDS_PER_HOUR

# State is one row per hour and input is pre-aggregated per task, so two partitions are enough.
_QUOTA_SETTINGS = {"spark.sql.shuffle.partitions": "2"}


def _hourly_requests_table(spark: SparkSession, folder: str) -> BatchTable:
    columns = "hour_start timestamp, requests long, match_requests long, failed long"
    return BatchTable(spark, f"{folder}/hours", columns, ["hour_start"])


def start_request_counts(
    responses: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Count requests and failures per UTC hour, with no watermark so late data is never dropped."""
    hourly_table = _hourly_requests_table(responses.sparkSession, folder)
    counts = (
        parse_envelopes(responses)
        .groupBy(F.window("fetched_at", "1 hour"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("endpoint") == MATCH).alias("match_requests"),
            F.count_if(~F.col("succeeded")).alias("failed"),
        )
        .withColumn("hour_start", F.col("window.start"))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_table.write(batch_id, batch_df)

    with settings(responses.sparkSession, _QUOTA_SETTINGS):
        return start(counts, process_batch, folder, every, output_mode="update")


def read_request_counts(
    spark: SparkSession, folder: str, quota: int = HOURLY_QUOTA
) -> DataFrame:
    """Read the current hourly counts and flag the hours that exceed the quota."""
    return (
        _hourly_requests_table(spark, folder)
        .current()
        .withColumn("over_quota", F.col("requests") > quota)
    )


def _listing_pairs_table(spark: SparkSession, folder: str) -> BatchTable:
    columns = "batch_date date, match_id long, listed_at timestamp, detail_at timestamp"
    return BatchTable(spark, f"{folder}/pairs", columns, ["batch_date", "match_id"])


def join_listings_to_documents(occurrences: DataFrame) -> DataFrame:
    """Join each match's first listing per batch to its next document within the deadline, if any.

    This range join uses time buckets as wide as the deadline, so a document is compared only with
    listings in the same or the previous bucket.
    """
    deadline_micros = FETCH_DEADLINE_SECONDS * MICROS_PER_SECOND
    listings = (
        occurrences.filter("listed")
        .groupBy("batch_date", "match_id")
        .agg(F.min("fetched_at").alias("listed_at"))
    )
    bucketed_listings = listings.selectExpr(
        "*", "explode(array(0, 1)) AS ahead"
    ).selectExpr(
        *listings.columns,
        f"unix_micros(listed_at) DIV {deadline_micros} + ahead AS slot",
    )
    details = occurrences.filter("NOT listed").selectExpr(
        "match_id",
        "fetched_at AS detail_at",
        f"unix_micros(fetched_at) DIV {deadline_micros} AS slot",
    )
    return (
        bucketed_listings.join(details, ["match_id", "slot"])
        .filter(
            f"unix_micros(detail_at) - unix_micros(listed_at) BETWEEN 0 AND {deadline_micros}"
        )
        .unionByName(listings, allowMissingColumns=True)
        .groupBy(*listings.columns)
        .agg(F.min("detail_at").alias("detail_at"))
    )


def start_listing_pairs(
    responses: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Join match listings to their documents as responses arrive.

    A stream-stream outer join would report a missing document only after later responses advance
    the watermark, which never happens if the downloader has failed. Instead, every occurrence is
    stored, and each micro-batch recomputes the pairs for the matches it contains.
    """
    spark = responses.sparkSession
    columns = "batch_date date, fetched_at timestamp, listed boolean, match_id long"
    keys = ["match_id", "batch_date", "fetched_at", "listed"]
    occurrences = BatchTable(spark, f"{folder}/sightings", columns, keys)
    pairs = _listing_pairs_table(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        match_ids = occurrences.write(batch_id, batch_df).select("match_id").distinct()
        pairs.write(
            batch_id,
            join_listings_to_documents(
                occurrences.history(batch_id + 1, among=match_ids)
            ),
        )

    return start(
        extract_match_occurrences(responses, "fetched_at"), process_batch, folder, every
    )


def read_listing_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Read all listings, flagging each as ``overdue`` until a document arrives by its deadline."""
    return (
        _listing_pairs_table(spark, folder)
        .current()
        .withColumn("overdue", F.col("detail_at").isNull())
    )
