"""Deduplicated alerts for scouts when a watchlist player scores or assists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from goalmouth.operators.joins import lookup_join
from goalmouth.sources.scratch import temporary_table
from goalmouth.star.goals import explode_goals, explode_goal_credits
from goalmouth.star.lookups import player_names
from goalmouth.star.matches import build_match_versions
from goalmouth.streaming.batch_table import BatchTable
from goalmouth.streaming.runner import start


def _alerts_table(spark: SparkSession, folder: str) -> BatchTable:
    columns = (
        "match_id long, player_id long, role string, first_seen timestamp, name string"
    )
    return BatchTable(
        spark, f"{folder}/alerts", columns, ["match_id", "player_id", "role"]
    )


def build_watchlist(keys: DataFrame, players: DataFrame) -> DataFrame:
    """Return ``player_id`` and ``name`` for each distinct player in (``kind``, ``id``) rows."""
    player_ids = keys.filter("kind = 'player'").selectExpr("id AS player_id").distinct()
    return player_ids.join(player_names(players), "player_id", "left")


def start_alerts(
    match_docs: DataFrame, watched: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append one alert per match, watched player and role, when first seen in any match version."""
    alerts = _alerts_table(match_docs.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        watched_credits = (
            lookup_join(batch_df, watched, ["player_id"], "inner")
            .groupBy(*alerts.keys, "name")
            .agg(F.min("landed_at").alias("first_seen"))
        )
        with temporary_table(watched_credits) as candidates:
            existing_alerts = alerts.history(batch_id, among=candidates)
            alerts.write(
                batch_id, candidates.join(existing_alerts, alerts.keys, "left_anti")
            )

    goal_credits = explode_goal_credits(
        explode_goals(build_match_versions(match_docs))
    ).selectExpr(
        "match_id", "player_id", "if(scored, 'goal', 'assist') AS role", "landed_at"
    )
    return start(goal_credits, process_batch, folder, every)


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alerts written so far."""
    alerts = _alerts_table(spark, folder)
    return alerts.history().select(*alerts.columns)
