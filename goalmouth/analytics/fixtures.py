"""Match-level and goal-level detail reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmouth.functions.goals import classify_goal
from goalmouth.functions.kickoff import (
    SECONDS_PER_DAY,
    day_label,
    kickoff_timestamp,
    day_start_epoch,
)
from goalmouth.functions.text import fixture_label, scoreline
from goalmouth.operators.ranking import top_k
from goalmouth.star.goals import explode_goals
from goalmouth.star.lookups import with_kickoff, with_names
from goalmouth.star.matches import filter_current_matches

PREVIEW_ROWS = 10
HIGH_SCORING_GOALS = 3


def is_in_competition(competition_id: int) -> Column:
    """Return a predicate for the matches, goals or player seasons of one league or cup season."""
    return F.col("competition_id") == competition_id


def is_kickoff_on(day: date) -> Column:
    """Return a predicate for one UTC day, as a ``date_unix`` range to allow Parquet pushdown."""
    return F.col("date_unix").between(
        day_start_epoch(day), day_start_epoch(day) + SECONDS_PER_DAY - 1
    )


def match_details(matches: DataFrame, time: DataFrame | None = None) -> DataFrame:
    """Return the teams, score, stadium and kickoff of every match with a kickoff time.

    The kickoff is looked up in the ``time`` dimension if one is provided.
    """
    if time is None:
        dated_matches = matches.filter("date_unix IS NOT NULL").withColumn(
            "ko_ts", kickoff_timestamp()
        )
    else:
        dated_matches = with_kickoff(matches, time, "inner")
    return dated_matches.select(
        "match_id",
        "home_name",
        "homegoalcount",
        "awaygoalcount",
        "away_name",
        "stadium_name",
        "ko_ts",
    )


def preview_matches(matches: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` matches by ``match_id`` as a deterministic preview."""
    return top_k(matches, ["match_id"], num_rows)


def competition_fixtures(match_docs: DataFrame, competition_id: int) -> DataFrame:
    """Return the current fixtures of one competition, labelled ``Home vs Away``."""
    matches = filter_current_matches(match_docs, is_in_competition(competition_id))
    return matches.select(
        "match_id", "date_unix", "status", fixture_label().alias("fixture")
    )


def matches_on_day(match_docs: DataFrame, day: date) -> DataFrame:
    """Return the matches currently scheduled for one UTC day, regardless of ingestion time."""
    return filter_current_matches(match_docs, is_kickoff_on(day)).select(
        "match_id",
        day_label().alias("match_day"),
        "date_unix",
        "competition_id",
        "homeid",
        "awayid",
        "status",
    )


def high_scoring_matches(
    matches: DataFrame, min_goals: int = HIGH_SCORING_GOALS
) -> DataFrame:
    """Return matches whose reported goal total is at least ``min_goals``, with their scorelines."""
    return matches.filter(F.col("totalgoalcount") >= min_goals).select(
        "match_id", "competition_id", "totalgoalcount", scoreline().alias("scoreline")
    )


def goal_star_view(
    matches: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Return one denormalized row per goal, with its kickoff, stadium, players and teams.

    ``matches`` must have one row per match. Names are looked up using only the ids and joined to
    the matches before the goals are exploded, so goal rows are never shuffled.
    """
    matches_with_goals = matches.filter("size(goal_scorers) > 0")
    return explode_goals(with_names(matches_with_goals, teams, players)).select(
        "match_id",
        "side",
        "side_no",
        "time",
        classify_goal().alias("kind"),
        kickoff_timestamp().alias("ko_ts"),
        "stadium_name",
        F.expr("player_names[player_id] AS scorer_name"),
        F.expr("player_names[assist_player_id] AS assist_name"),
        F.expr("team_names[homeid] AS home_team"),
        F.expr("team_names[awayid] AS away_team"),
    )
