"""Entry points for running data quality checks and audits on a folder of feed tables.

Queries that persist output write under ``output_dir``, which defaults to a scratch folder.
"""

from pyspark.sql import DataFrame, SparkSession

from goalmouth.feed import Feed
from goalmouth.plans.load import rebuild
from goalmouth.quality import completeness, consistency, files, gate
from goalmouth.schemas import STAR_TABLE_SCHEMAS
from goalmouth.sources.key_lists import write_key_lists
from goalmouth.sources.scratch import materialize, create_scratch_folder
from goalmouth.star.dimensions import get_latest_seasons
from goalmouth.star.store import StarStore


def quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema and check row counts; matches and goals must not be empty."""
    return gate.check_row_counts(
        rebuild(StarStore(spark, output_dir), Feed(spark, data_dir))
    )


def run_sql_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema and run the configured SQL checks against it."""
    feed = Feed(spark, data_dir)
    checks = gate.load_configured_checks(feed.table("quality_checks"))
    return gate.evaluate_sql_checks(rebuild(StarStore(spark, output_dir), feed), checks)


def star_integrity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the star schema and count, per foreign key, the rows an inner join would drop."""
    store = rebuild(StarStore(spark, output_dir), Feed(spark, data_dir))
    return consistency.check_referential_integrity(
        {table: store.read(table) for table in STAR_TABLE_SCHEMAS}
    )


def validate_landed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each landed file and quarantine the invalid ones."""
    quarantine_path = (
        f"{output_dir or create_scratch_folder(spark, 'validation')}/quarantine"
    )
    return files.validate_files(
        Feed(spark, data_dir).table("landed_files"), quarantine_path
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types in landed documents, with their batch date ranges."""
    return files.detect_schema_drift(Feed(spark, data_dir).table("landed_files"))


def missing_dimension_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find teams and players without a document, and write key lists for the next fetch."""
    feed = Feed(spark, data_dir)
    missing_keys = materialize(
        completeness.find_missing_dimension_keys(
            feed.matches, feed.table("team_docs"), feed.table("player_seasons")
        )
    )
    write_key_lists(
        missing_keys,
        f"{output_dir or create_scratch_folder(spark, 'missing')}/key_lists",
    )
    return missing_keys


def unfetched_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches that a daily run listed but didn't fetch, for backfilling."""
    return completeness.find_unfetched_matches(
        Feed(spark, data_dir).table("api_responses")
    )


def incomplete_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paginated listings with missing pages, and the page to resume from."""
    return completeness.find_incomplete_listings(
        Feed(spark, data_dir).table("api_responses")
    )


def league_listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches in a league listing whose document is missing or conflicts with the listing."""
    feed = Feed(spark, data_dir)
    return completeness.find_league_listing_gaps(
        feed.table("api_responses"), feed.matches
    )


def league_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ingested matches for each league season available in the feed."""
    feed = Feed(spark, data_dir)
    return completeness.compute_league_list_coverage(
        feed.table("api_responses"), feed.matches
    )


def placeholder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls and placeholders for unknown values in each analytic column."""
    feed = Feed(spark, data_dir)
    players = get_latest_seasons(feed.table("player_seasons"))
    tables = {"matches": feed.matches, "goals": feed.goals, "players": players}
    return completeness.profile_placeholders(tables)


def batch_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per match day, how many results met the 7 am deadline and how late the rest were."""
    return completeness.compute_batch_freshness(
        Feed(spark, data_dir).table("match_docs")
    )


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches whose score fields are inconsistent with each other or with the goal details."""
    return consistency.reconcile_scores(Feed(spark, data_dir).matches)


def match_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report changes to matches between downloads, which an append-only load would miss."""
    return consistency.find_match_revisions(Feed(spark, data_dir).table("match_docs"))


def namesake_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find display names shared by multiple players."""
    feed = Feed(spark, data_dir)
    return consistency.find_duplicate_player_names(feed.goals, feed.players)
