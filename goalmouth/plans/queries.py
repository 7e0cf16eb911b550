"""Load jobs that run on a folder of feed tables.

Each job writes under ``output_dir``, or under a scratch folder if none is given, then reads its
output back and returns it.
"""

import logging
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.analytics.stored import stored_report
from goalmouth.feed import Feed
from goalmouth.plans import adhoc_sql, daily, history, ingest, load, receipts, staging
from goalmouth.quality import gate
from goalmouth.schemas import DOCUMENT_SCHEMAS, LINEUP_DOCUMENT_SCHEMA
from goalmouth.sources import key_lists, landing
from goalmouth.sources.scratch import materialize, create_scratch_folder
from goalmouth.sources.tables import read_table, write_table
from goalmouth.star import starts
from goalmouth.star.store import MONTH_COLUMN, StarStore, month_partition

logger = logging.getLogger(__name__)


def _rebuild_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    return load.rebuild(
        StarStore(spark, output_dir), Feed(spark, data_dir), [table]
    ).read(table)


def _restore_landing_folder(
    spark: SparkSession, data_dir: str, *subfolders: str
) -> str:
    folder = create_scratch_folder(spark, "landing")
    files = Feed(spark, data_dir).table("landed_files")
    landing.pack_files(files, folder, subfolders, compressed=True)
    return folder


def dim_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the matches dimension from the latest download of each match."""
    return _rebuild_table(spark, data_dir, output_dir, "matches")


def dim_time(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the time dimension, with one row per kickoff."""
    return _rebuild_table(spark, data_dir, output_dir, "time")


def fact_goals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the goals fact table from the nested goal lists."""
    return _rebuild_table(spark, data_dir, output_dir, "goals")


def dim_teams(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the teams dimension from the latest download of each team."""
    return _rebuild_table(spark, data_dir, output_dir, "teams")


def dim_players(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the players dimension from the latest season of each player."""
    return _rebuild_table(spark, data_dir, output_dir, "players")


def star_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sql: str = adhoc_sql.GOALS_BY_YEAR_CONTINENT_POSITION,
) -> DataFrame:
    """Rebuild all five tables and run a query (default: goals by year, continent and position)."""
    store = load.rebuild(StarStore(spark, output_dir), Feed(spark, data_dir))
    return adhoc_sql.run_sql(store, sql)


def saved_sql_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all five tables, save three SQL reports, and count each report's rows per match."""
    store = load.rebuild(StarStore(spark, output_dir), Feed(spark, data_dir))
    reports = adhoc_sql.save_reports(
        store, adhoc_sql.SAVED_REPORTS, f"{store.root}/reports"
    )
    report_dfs = [
        df.select(F.lit(name).alias("report"), "match_id")
        for name, df in reports.items()
    ]
    by_match = reduce(DataFrame.unionByName, report_dfs).groupBy("report", "match_id")
    return by_match.agg(F.count("*").alias("result_rows"))


def stored_star_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report: str = "team_months",
    first_month: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Rebuild all five tables and run a report on them (default: each team's record by month)."""
    store = load.rebuild(StarStore(spark, output_dir), Feed(spark, data_dir))
    return stored_report(store, report, first_month, last_month)


def fact_starts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the player starts fact table from the line-ups in the archived files."""
    files = Feed(spark, data_dir).table("landed_files")
    documents = landing.parse_files(files, "matches", LINEUP_DOCUMENT_SCHEMA)
    starts_df = starts.fact_starts(documents.withColumnRenamed("file_id", "record_id"))
    starts_df = starts_df.withColumn(MONTH_COLUMN, month_partition())
    path = StarStore(spark, output_dir).path("starts")
    write_table(starts_df, path, "overwrite", MONTH_COLUMN, order=["match_id"])
    return read_table(spark, path, starts_df.schema).drop(MONTH_COLUMN)


def scan_match_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived match files and read them as typed rows with nested goals."""
    folder = _restore_landing_folder(spark, data_dir, "matches")
    return landing.scan_matches(spark, folder).drop("batch_date", "record_no")


def scan_team_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived team files and read them as typed rows."""
    folder = _restore_landing_folder(spark, data_dir, "teams")
    return landing.scan_teams(spark, folder).drop("batch_date", "record_no")


def scan_player_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived player files and read them as one typed row per season."""
    folder = _restore_landing_folder(spark, data_dir, "players")
    return landing.scan_players(spark, folder).drop("batch_date", "record_no")


def load_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived JSON files and load all five tables from them."""
    store = StarStore(spark, output_dir)
    load.load_folder(store, _restore_landing_folder(spark, data_dir, *DOCUMENT_SCHEMAS))
    return receipts.dimension_coverage(store)


def daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    staging_dir: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """List, stage, load and validate the given days (all by default) from the API responses."""
    responses = Feed(spark, data_dir).table("api_responses")
    staging_dir = staging_dir or create_scratch_folder(spark, "staging")
    return daily.run_daily_batches(
        responses, staging_dir, StarStore(spark, output_dir), days
    )


def daily_dimension_upkeep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Rebuild teams and players, then upsert the daily runs' documents in incremental loads."""
    feed = Feed(spark, data_dir)
    store = load.rebuild(StarStore(spark, output_dir), feed, ["teams", "players"])
    for responses in history.split_by_batch_date(feed.table("api_responses"), loads):
        daily.refresh_dimensions(responses, store)
    return receipts.refreshed_members(store)


def maintain_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: str | None = None,
) -> DataFrame:
    """Run the load, daily and merge stages, or only ``stage``, checking row counts after each."""
    feed = Feed(spark, data_dir)
    store = StarStore(spark, output_dir)
    stages = {
        "load": lambda: load.load_folder(
            store, _restore_landing_folder(spark, data_dir, *DOCUMENT_SCHEMAS)
        ),
        "daily": lambda: daily_run(spark, data_dir, store.root),
        "merge": lambda: load.merge_matches(store, feed.table("match_docs")),
    }
    snapshots = []
    for name in [stage] if stage else stages:
        stages[name]()
        try:
            gate.enforce_checks(gate.check_row_counts(store))
        except gate.QualityError as error:
            logger.error("after the stage %s: %s", name, error)
        coverage = receipts.coverage_per_month(store)
        snapshots.append(materialize(coverage.select(F.lit(name).alias("stage"), "*")))
    return reduce(DataFrame.unionByName, snapshots)


def replace_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the first run of every day, then overwrite the partitions of days that were rerun."""
    match_docs = Feed(spark, data_dir).table("match_docs")
    path = f"{output_dir or create_scratch_folder(spark, 'staging')}/staged_matches"
    staging.stage_runs(match_docs.filter("run_no <= 1"), path)
    staging.stage_runs(match_docs.filter("run_no > 1"), path)
    return staging.read_staged(spark, path).select(
        "batch_date",
        F.col("id").alias("match_id"),
        "run_no",
        "record_id",
        "status",
        "totalgoalcount",
    )


def upsert_corrected_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Merge the history in incremental loads, so that newer downloads replace stored matches."""
    store = StarStore(spark, output_dir)
    for match_docs in history.split_by_batch_date(
        Feed(spark, data_dir).table("match_docs"), loads
    ):
        load.merge_matches(store, match_docs)
    return receipts.merged_matches(store)


def unwrap_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the records from every response page as raw JSON, by endpoint."""
    path = f"{output_dir or create_scratch_folder(spark, 'responses')}/raw_records"
    ingest.land_raw_records(Feed(spark, data_dir).table("api_responses"), path)
    return ingest.read_raw_records(spark, path)


def fetch_listed_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lists_dir: str | None = None,
    packed: bool = True,
) -> DataFrame:
    """Land documents for the teams and players in CSV key lists (default: the archived lists)."""
    feed = Feed(spark, data_dir)
    if lists_dir is None:
        lists_dir = create_scratch_folder(spark, "lists")
        key_lists.restore_key_lists(feed.table("key_lines"), lists_dir)
    return ingest.land_listed_documents(
        key_lists.read_key_lists(spark, lists_dir),
        feed.table("api_responses"),
        output_dir or create_scratch_folder(spark, "landing"),
        packed,
    )


def competition_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered players of each league season, across all response pages."""
    feed = Feed(spark, data_dir)
    return ingest.build_competition_rosters(
        feed.table("api_responses"), feed.table("player_seasons")
    )


def export_league_seasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the league list as CSV, with one row per season."""
    path = f"{output_dir or create_scratch_folder(spark, 'export')}/league_seasons"
    return ingest.export_league_seasons(
        Feed(spark, data_dir).table("league_docs"), path
    )
