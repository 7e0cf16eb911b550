"""Streaming jobs, backfilled from a directory of feed tables.

The archive is split into ``deliveries`` consecutive periods. After each delivery, the job processes
the available data and stops, so later runs resume from the checkpoint and read only new files.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from goalmouth.feed import Feed
from goalmouth.plans.history import split_by_batch_date, split_by_timestamp
from goalmouth.plans.receipts import stored_goals
from goalmouth.sources.key_lists import parse_key_lines
from goalmouth.sources.scratch import materialize, create_scratch_folder
from goalmouth.star.store import StarStore
from goalmouth.streaming import alerts, feed_monitor
from goalmouth.streaming.incremental_load import start_incremental_load
from goalmouth.streaming.runner import replay
from goalmouth.streaming.totals import GOAL_INVOLVEMENT, WEEKLY_GOALS, RunningTotals

DEFAULT_DELIVERIES = 2


def _replay_totals(feed: Feed, totals: RunningTotals, deliveries: int) -> DataFrame:
    folder = create_scratch_folder(feed.spark, "totals")
    batches = split_by_timestamp(feed.table("match_docs"), "landed_at", deliveries)
    replay(batches, "match_docs", partial(totals.start, folder=folder))
    return totals.read(feed.spark, folder)


def stream_incremental_load(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Incrementally load JSON match documents into the matches, time and goals tables."""
    store = StarStore(spark)
    batches = split_by_batch_date(Feed(spark, data_dir).table("match_docs"), deliveries)
    replay(batches, "match_docs", partial(start_incremental_load, store=store), "json")
    return stored_goals(store)


def stream_goal_involvement(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Maintain goal and assist totals per player and competition, applying match corrections."""
    return _replay_totals(Feed(spark, data_dir), GOAL_INVOLVEMENT, deliveries)


def stream_weekly_goals(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Maintain weekly match and goal totals per competition, counting late results separately."""
    return _replay_totals(Feed(spark, data_dir), WEEKLY_GOALS, deliveries)


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Emit one alert per goal or assist by a watchlist player in a newly landed match."""
    feed = Feed(spark, data_dir)
    folder = create_scratch_folder(spark, "alerts")
    watchlist = materialize(
        alerts.build_watchlist(parse_key_lines(feed.table("key_lines")), feed.players)
    )
    batches = split_by_timestamp(feed.table("match_docs"), "landed_at", deliveries)
    replay(
        batches,
        "match_docs",
        partial(alerts.start_alerts, watched=watchlist, folder=folder),
    )
    return alerts.read_alerts(spark, folder)


def stream_listing_to_detail(
    spark: SparkSession, data_dir: str, deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Join each listed match to its detail document and flag those not fetched within an hour."""
    folder = create_scratch_folder(spark, "listings")
    batches = split_by_timestamp(
        Feed(spark, data_dir).table("api_responses"), "fetched_at", deliveries
    )
    replay(
        batches,
        "api_responses",
        partial(feed_monitor.start_listing_pairs, folder=folder),
    )
    return feed_monitor.read_listing_pairs(spark, folder)


def stream_request_quota(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = DEFAULT_DELIVERIES,
    quota: int = feed_monitor.HOURLY_QUOTA,
) -> DataFrame:
    """Count API requests and failures per hour and compare usage with the quota."""
    folder = create_scratch_folder(spark, "quota")
    batches = split_by_timestamp(
        Feed(spark, data_dir).table("api_responses"), "fetched_at", deliveries
    )
    replay(
        batches,
        "api_responses",
        partial(feed_monitor.start_request_counts, folder=folder),
    )
    return feed_monitor.read_request_counts(spark, folder, quota)
