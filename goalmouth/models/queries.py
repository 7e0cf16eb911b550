"""Entry points that run the models on a directory of feed tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from goalmouth.analytics.scouting import get_regular_players, compute_season_totals
from goalmouth.feed import Feed
from goalmouth.models import forecast, networks, outcome, profiles, ratings
from goalmouth.sources.scratch import materialize, create_scratch_folder
from goalmouth.sources.tables import read_table, write_table

logger = logging.getLogger(__name__)


def _load_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return compute_season_totals(feed.goals, feed.table("player_seasons"))


def _report_metrics(metrics: DataFrame, name: str, output_dir: str | None) -> None:
    """Write a single row of evaluation metrics as JSON and log it."""
    spark = metrics.sparkSession
    path = f"{output_dir or create_scratch_folder(spark, 'model')}/{name}"
    write_table(metrics, path, "overwrite", file_format="json")
    logger.info(
        "%s: %s", name, read_table(spark, path, metrics.schema, "json").first().asDict()
    )


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Elo ratings for all teams, updated monthly."""
    return ratings.compute_elo_ratings(Feed(spark, data_dir).matches)


def team_attack_defence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted attack and defence strengths."""
    return ratings.compute_team_strengths(Feed(spark, data_dir).matches)


def assist_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score playmakers by their PageRank in the assist network."""
    return networks.rank_assist_network(Feed(spark, data_dir).goals)


def comparable_team_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of teams connected by matches, within which ratings are comparable."""
    return networks.find_comparable_team_pools(Feed(spark, data_dir).matches)


def similar_players(
    spark: SparkSession, data_dir: str, k: int = profiles.NUM_SIMILAR_PLAYERS
) -> DataFrame:
    """Find each regular player's ``k`` nearest neighbours by goal and assist rates."""
    return profiles.find_similar_players(
        get_regular_players(_load_season_totals(spark, data_dir)), k
    )


def player_profile_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = profiles.NUM_PLAYER_CLUSTERS
) -> DataFrame:
    """Cluster regular players by their goal and assist rates."""
    return profiles.cluster_players(
        get_regular_players(_load_season_totals(spark, data_dir)), num_clusters
    )


def match_outcome_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predict_from: date = outcome.PREDICT_FROM,
) -> DataFrame:
    """Predict match outcome probabilities from ``predict_from`` onwards and report the log loss."""
    predictions = materialize(
        outcome.predict_outcomes(Feed(spark, data_dir).matches, predict_from)
    )
    _report_metrics(
        outcome.compute_log_losses(predictions), "outcome_accuracy", output_dir
    )
    return predictions.drop("p_baseline")


def involvement_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: str = forecast.FORECAST_SEASON,
) -> DataFrame:
    """Forecast each player's goals plus assists in a season and report the mean squared error."""
    season_totals = _load_season_totals(spark, data_dir)
    predictions = materialize(forecast.forecast_involvements(season_totals, season))
    _report_metrics(
        forecast.compute_mean_squared_errors(predictions),
        "forecast_accuracy",
        output_dir,
    )
    return predictions.drop("baseline")
