"""Daily job: list a day's matches, stage their documents, then load and validate the star schema.

The staging folder holds JSON Lines partitioned by day. Each line is either a page of the day's
listing or the document of a listed match, with the feed's original payload:

    {"endpoint": "match", "response_id": 17, "data": {"id": 3081688, ...}}
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from goalmouth.functions.json_records import explode_records
from goalmouth.operators.versions import first_per_key
from goalmouth.plans.load import append_matches, upsert_dimension
from goalmouth.schemas import ID_ONLY_SCHEMA, DOCUMENT_SCHEMAS, MATCH_DOCUMENT_SCHEMA
from goalmouth.session import run_concurrently
from goalmouth.sources.responses import (
    DAY_LISTING,
    MATCH,
    PLAYER,
    TEAM,
    documents,
    extract_match_occurrences,
    parse_payload_records,
)
from goalmouth.sources.scratch import materialize_and_measure
from goalmouth.sources.tables import read_table, write_table
from goalmouth.star.matches import get_first_delivered_matches, clear_lineage
from goalmouth.star.store import MONTHLY_TABLES, StarStore

logger = logging.getLogger(__name__)

_STAGED_LINE_FORMAT = '{"endpoint": "%s", "response_id": %d, "data": %s}'
_STAGED_LINE_PREFIX_PATTERN = r'\A\{"endpoint": "([^"]*)", "response_id": ([^,]*),'
_STAGED_SCHEMA = StructType().add("body", StringType()).add("batch_date", DateType())


def run_daily_batches(
    responses: DataFrame,
    staging_path: str,
    store: StarStore,
    batch_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Run the job for the given batch dates (all by default) and return one report row per date.

    Multiple dates are processed in one pass, with the same result as running them in date order,
    and reruns are idempotent. Only the responses for these dates are read. Their teams and players
    are upserted, and all others are left unchanged.
    """
    date_filter = (
        F.lit(True) if batch_dates is None else F.col("batch_date").isin(*batch_dates)
    )
    responses = responses.filter(date_filter)

    def load_matches() -> DataFrame:
        stage_daily_batches(responses, staging_path)
        staged = read_staged_responses(store.spark, staging_path).filter(date_filter)
        matches = get_first_delivered_matches(
            documents(staged, MATCH, MATCH_DOCUMENT_SCHEMA)
        )
        append_task = partial(
            append_matches, store, clear_lineage(matches, "record_id")
        )
        months, download_stats = run_concurrently(
            store.spark, [append_task, partial(_count_downloads, staged)]
        )
        return _build_daily_report(store, months, *download_stats)

    refresh_task = partial(refresh_dimensions, responses, store)
    return run_concurrently(store.spark, [load_matches, refresh_task])[0]


def refresh_dimensions(responses: DataFrame, store: StarStore) -> None:
    """Upsert the team and player documents in ``responses`` into their dimension tables."""

    def refresh_table(table: str, endpoint: str) -> None:
        upsert_dimension(
            store, table, documents(responses, endpoint, DOCUMENT_SCHEMAS[table])
        )

    endpoint_by_table = {"teams": TEAM, "players": PLAYER}
    run_concurrently(
        store.spark,
        [partial(refresh_table, *item) for item in endpoint_by_table.items()],
    )


def stage_daily_batches(responses: DataFrame, staging_path: str) -> None:
    """Stage each day's listing and the latest document for every listed match.

    Failed listings are staged with a null payload, so that day's partition is still overwritten.
    """
    keys = ["batch_date", "id"]
    listings = parse_payload_records(responses, ID_ONLY_SCHEMA, DAY_LISTING)
    listed_keys = (
        explode_records(listings.filter("in_array"), "batch_date")
        .select(*keys)
        .distinct()
    )
    match_responses = parse_payload_records(responses, ID_ONLY_SCHEMA, MATCH).filter(
        "NOT in_array"
    )
    match_docs = explode_records(
        match_responses, "batch_date", "endpoint", "response_id", "body"
    )
    latest_listed_docs = first_per_key(match_docs, keys, ["response_id DESC"]).join(
        listed_keys, keys, "left_semi"
    )

    def to_json_lines(df: DataFrame, body_expr: str) -> DataFrame:
        payload = F.expr(f"coalesce(get_json_object({body_expr}, '$.data'), 'null')")
        return df.select(
            F.format_string(_STAGED_LINE_FORMAT, "endpoint", "response_id", payload),
            "batch_date",
        )

    lines = to_json_lines(listings, "if(in_array, body, NULL)").union(
        to_json_lines(latest_listed_docs, "body")
    )
    write_table(
        lines.toDF(*_STAGED_SCHEMA.names),
        staging_path,
        "replace_partitions",
        "batch_date",
        "text",
    )


def read_staged_responses(spark: SparkSession, staging_path: str) -> DataFrame:
    """Read the staged lines for all batch dates, each as the ``body`` of its source response."""
    lines = read_table(spark, staging_path, _STAGED_SCHEMA, "text")
    return lines.withColumns(
        {
            "endpoint": F.regexp_extract("body", _STAGED_LINE_PREFIX_PATTERN, 1),
            "response_id": F.regexp_extract(
                "body", _STAGED_LINE_PREFIX_PATTERN, 2
            ).try_cast("long"),
        }
    )


def count_added_rows(
    store: StarStore, batch_dates: Sequence[date], months: Sequence[str]
) -> DataFrame:
    """Count the rows each daily batch added to the given kickoff months, using lineage columns.

    Matches written by other loads for the same batch dates have a ``record_id`` and are excluded.
    """
    date_filter = F.col("batch_date").isin(*batch_dates)
    matches, goals = (
        store.read_months(table, months).filter(date_filter) for table in MONTHLY_TABLES
    )
    kickoffs = store.read_stored("time").filter(date_filter)
    counts_per_kickoff = (
        matches.filter("record_id IS NULL")
        .join(goals.groupBy("match_id").count(), "match_id", "left")
        .groupBy("batch_date", "date_unix")
        .agg(F.count("*").alias("matches"), F.sum("count").alias("goals"))
        .join(kickoffs, ["batch_date", "date_unix"], "left")
    )
    return counts_per_kickoff.groupBy("batch_date").agg(
        F.sum("matches").alias("matches_added"),
        F.sum("goals").alias("goals_added"),
        F.count("ko_ts").alias("kickoffs_added"),
    )


def _count_downloads(staged: DataFrame) -> tuple[DataFrame, list[date]]:
    """Return the ``listed`` and ``fetched`` match counts per batch date, and the list of dates."""
    download_counts, metrics = materialize_and_measure(
        extract_match_occurrences(staged)
        # Include batch dates with no listed matches.
        .unionByName(staged.select("batch_date"), allowMissingColumns=True)
        .distinct()
        .groupBy("batch_date")
        .agg(
            F.expr("count_if(listed) AS listed"),
            F.expr("count_if(NOT listed) AS fetched"),
        ),
        F.collect_set("batch_date").alias("days"),
    )
    return download_counts, metrics["days"]


def _build_daily_report(
    store: StarStore,
    months: Sequence[str],
    download_counts: DataFrame,
    batch_dates: Sequence[date],
) -> DataFrame:
    report, metrics = materialize_and_measure(
        download_counts.join(
            count_added_rows(store, batch_dates, months), "batch_date", "left"
        ).fillna(0),
        F.expr("min(batch_date) FILTER (WHERE goals_added > 0) AS first_goal"),
        F.expr("sum(goals_added) AS goals"),
    )
    # A stored goal implies a stored match, so the non-empty check passes from the first batch with
    # a goal onwards, or for all batches if another load has stored a goal.
    failed_dates = [
        batch_date
        for batch_date in batch_dates
        if batch_date < (metrics["first_goal"] or date.max)
    ]
    if failed_dates and store.read("goals").count() > metrics["goals"]:
        failed_dates = []
    if failed_dates:
        logger.error(
            "matches or goals is still empty after the run of %s", max(failed_dates)
        )
    return report.withColumn("passed", ~F.col("batch_date").isin(failed_dates))
