"""Scouting reports based on playing time, age and club history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.functions.goals import is_known_id, per_90
from goalmouth.operators.joins import lookup_join
from goalmouth.operators.ranking import top_k_per_group
from goalmouth.operators.sequences import assign_range_blocks, find_value_runs
from goalmouth.operators.versions import first_per_key, latest_first_order
from goalmouth.star.goals import explode_goal_credits, aggregate_credits

# Equivalent to ten full matches. Rates from smaller samples are too noisy.
MIN_REGULAR_MINUTES = 900
PROSPECT_MAX_AGE = 23
SHORTLIST_LENGTH = 20

_SEASON_KEYS = ["player_id", "competition_id"]


def compute_season_totals(goals: DataFrame, player_seasons: DataFrame) -> DataFrame:
    """Return the latest record per player season, with its goal and assist totals.

    Seasons whose latest record has no ``minutes`` played are dropped.
    """
    seasons = player_seasons.withColumnsRenamed(
        {"id": "player_id", "minutes_played_overall": "minutes"}
    ).dropna(subset=_SEASON_KEYS)
    return (
        first_per_key(seasons, _SEASON_KEYS, latest_first_order(seasons))
        .filter("minutes > 0")
        .join(
            aggregate_credits(explode_goal_credits(goals), *_SEASON_KEYS),
            _SEASON_KEYS,
            "left",
        )
        .fillna(0, ["goals", "assists", "involvements"])
    )


def get_regular_players(
    season_totals: DataFrame, min_minutes: int = MIN_REGULAR_MINUTES
) -> DataFrame:
    """Return career totals and per-90 rates for players with at least ``min_minutes`` played.

    Expects the output of ``compute_season_totals``.
    """
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("minutes", "goals", "assists", "involvements")
    ]
    rates = {
        "goals_per_90": per_90(F.col("goals")),
        "assists_per_90": per_90(F.col("assists")),
        "per_90": per_90(F.col("involvements")),
    }
    career_totals = season_totals.groupBy("player_id").agg(*sum_exprs)
    return career_totals.filter(F.col("minutes") >= min_minutes).withColumns(rates)


def involvement_per_90(season_totals: DataFrame) -> DataFrame:
    """Compute goals plus assists per 90 minutes for each row from ``compute_season_totals``."""
    rate = per_90(F.col("involvements")).alias("per_90")
    return season_totals.select(
        *_SEASON_KEYS, "club_team_id", "minutes", "goals", "assists", rate
    )


def scouting_shortlist(
    season_totals: DataFrame,
    players: DataFrame,
    max_age: int = PROSPECT_MAX_AGE,
    k: int = SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the top ``k`` young regular players in each position by goal involvements per 90."""
    young_players = players.filter(
        F.col("age").between(1, max_age) & (F.col("position") != "")
    ).select("player_id", F.col("known_as").alias("name"), "age", "position")
    candidates = get_regular_players(season_totals).join(young_players, "player_id")
    return top_k_per_group(
        candidates, ["position"], ["per_90 DESC", "player_id"], k
    ).select(
        "position",
        "place",
        "player_id",
        "name",
        "age",
        "minutes",
        "involvements",
        "per_90",
    )


def player_club_spells(player_seasons: DataFrame) -> DataFrame:
    """Return one row per player and club spell. Rejoining a former club starts a new spell."""
    timestamp_col = "last_match_timestamp"
    club_seasons = player_seasons.filter(is_known_id("club_team_id"))
    valid_seasons = club_seasons.filter(f"id IS NOT NULL AND {timestamp_col} > 0")
    snapshots = first_per_key(
        valid_seasons,
        ["id", timestamp_col],
        ["competition_id DESC", *latest_first_order(valid_seasons)],
    )
    snapshots = assign_range_blocks(
        snapshots.select("id", timestamp_col, "club_team_id"), "id", [timestamp_col]
    )
    return find_value_runs(
        snapshots, "id", timestamp_col, F.col("block"), "club_team_id"
    ).selectExpr(
        "id AS player_id",
        "int(run_no) AS spell_no",
        "club_team_id",
        "first_seen",
        "last_seen",
        "next_value AS next_club_id",
        "next_seen AS valid_to",
    )


def transfer_flows(spells: DataFrame) -> DataFrame:
    """Count transfers by source and destination club from the output of ``player_club_spells``."""
    return (
        spells.filter("next_club_id IS NOT NULL")
        .groupBy(
            F.expr("club_team_id AS from_team_id"), F.expr("next_club_id AS to_team_id")
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("player_id").alias("players"),
            F.max("valid_to").alias("last_arrival"),
        )
    )


def squad_profile(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each current squad's size, mean age, height and weight, and foreign player count."""
    club_players = players.filter(is_known_id("club_team_id")).withColumnRenamed(
        "club_team_id", "team_id"
    )
    mean_exprs = [
        f"avg(if({m} > 0, {m}, NULL)) AS mean_{m}" for m in ("age", "height", "weight")
    ]
    foreign_count_sql = (
        "if(country IS NULL, NULL, count_if(nationality <> country)) AS foreign_players"
    )
    return (
        lookup_join(club_players, teams, ["team_id"])
        .groupBy("team_id", "name", "country")
        .agg(
            F.expr("count(*) AS players"),
            *map(F.expr, mean_exprs),
            F.expr(foreign_count_sql),
        )
        .drop("country")
    )
