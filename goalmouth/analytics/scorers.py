"""Player goal and assist reports.

Goals are aggregated per player before the name lookup, so prolific scorers do not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.functions.goals import (
    UNKNOWN_ID,
    OWN_GOAL_MARKER,
    parse_goal_clock,
    classify_goal,
    is_own_goal,
    is_penalty,
    is_known_id,
)
from goalmouth.functions.kickoff import SECONDS_PER_DAY
from goalmouth.operators.joins import lookup_join
from goalmouth.operators.ranking import top_k, top_k_per_group, with_shared_rank
from goalmouth.operators.sequences import assign_range_blocks, with_running_aggregates
from goalmouth.sources.scratch import materialize
from goalmouth.star.goals import explode_goal_credits, aggregate_credits
from goalmouth.star.lookups import player_names

HAT_TRICK_GOALS = 3
FORM_DAYS = 30


def goals_per_name(goals: DataFrame, players: DataFrame) -> DataFrame:
    """Count goals by display name.

    Players who share a name are grouped together. Scorers missing from ``players`` are dropped.
    """
    return (
        goals.groupBy("player_id")
        .count()
        .join(player_names(players), "player_id")
        .groupBy("name")
        .agg(F.sum("count").alias("goals_scored"))
        .select("goals_scored", "name")
    )


def top_scorers(goals: DataFrame, players: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` player names with the most goals, breaking ties alphabetically."""
    sort_order = [F.desc("goals_scored"), F.asc_nulls_last("name")]
    return top_k(goals_per_name(goals, players), sort_order, k)


def goal_involvement(goals: DataFrame, players: DataFrame) -> DataFrame:
    """Rank all players by goals plus assists.

    Players who share a name are ranked separately. Those missing from ``players`` are retained.
    """
    totals = aggregate_credits(explode_goal_credits(goals, own_goals=True), "player_id")
    ranked = with_shared_rank(totals, [], ["involvements"], "rank")
    return ranked.join(player_names(players), "player_id", "left").select(
        "player_id", "name", "goals", "assists", "involvements", "rank"
    )


def competition_top_scorers(
    goals: DataFrame, players: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` scorers in each competition, breaking ties by lowest player id."""
    totals = (
        goals.filter(is_known_id("player_id") & F.col("competition_id").isNotNull())
        .groupBy("competition_id", "player_id")
        .agg(F.count("*").alias("goals"))
    )
    top_players = top_k_per_group(
        totals, ["competition_id"], ["goals DESC", "player_id"], k
    )
    return lookup_join(top_players, player_names(players), ["player_id"]).select(
        "competition_id", "place", "player_id", "name", "goals"
    )


def player_goal_kinds(
    goals: DataFrame, own_goal_marker: str = OWN_GOAL_MARKER
) -> DataFrame:
    """Count each scorer's goals by kind and by side. Home and away counts exclude own goals."""
    return (
        goals.filter(is_known_id("player_id"))
        .withColumn("kind", classify_goal(own_goal_marker=own_goal_marker))
        .groupBy("player_id")
        .agg(
            F.expr("count_if(kind = 'regular') AS regular"),
            F.expr("count_if(kind = 'penalty') AS penalties"),
            F.expr("count_if(kind = 'own_goal') AS own_goals"),
            F.expr("count_if(kind = 'other') AS other"),
            F.expr("count_if(kind <> 'own_goal' AND side = 'home') AS home_goals"),
            F.expr("count_if(kind <> 'own_goal' AND side = 'away') AS away_goals"),
        )
        .withColumn(
            "penalty_share", F.expr("try_divide(penalties, home_goals + away_goals)")
        )
    )


def filter_assisted_goals(goals: DataFrame) -> DataFrame:
    """Keep goals whose scorer and assister are known and distinct, excluding own goals."""
    both_known = is_known_id("player_id") & is_known_id("assist_player_id")
    return goals.filter(both_known & ~is_own_goal()).filter(
        "player_id <> assist_player_id"
    )


def assist_partnerships(goals: DataFrame) -> DataFrame:
    """Count assisted goals for each pair of players, in each direction and in total."""
    per_match = (
        filter_assisted_goals(goals)
        .groupBy(
            "match_id",
            "date_unix",
            F.least("player_id", "assist_player_id").alias("player_a"),
            F.greatest("player_id", "assist_player_id").alias("player_b"),
        )
        .agg(
            F.expr("count_if(assist_player_id < player_id) AS a_to_b"),
            F.expr("count_if(assist_player_id > player_id) AS b_to_a"),
        )
    )
    return per_match.groupBy("player_a", "player_b").agg(
        F.expr("sum(a_to_b) AS a_to_b"),
        F.expr("sum(b_to_a) AS b_to_a"),
        F.expr("sum(a_to_b + b_to_a) AS goals"),
        F.expr("count(*) AS matches"),
        F.expr("max(date_unix) AS last_kickoff"),
    )


def team_goal_share(goals: DataFrame) -> DataFrame:
    """Compute the share of a team's goals in a competition that each player scored or assisted."""
    team_keys = ["competition_id", "team_id"]
    # Count each goal once under the UNKNOWN_ID sentinel for the team total, and once per player.
    player_ids = [
        F.when(~is_own_goal(), F.col(id_col))
        for id_col in ("player_id", "assist_player_id")
    ]
    credited_ids = F.array_distinct(F.array(F.lit(UNKNOWN_ID), *player_ids))
    counts = materialize(
        goals.dropna(subset=team_keys)
        .select(*team_keys, F.explode(credited_ids).alias("player_id"))
        .groupBy(*team_keys, "player_id")
        .agg(F.count("*").alias("involved"))
    )
    team_totals = counts.filter(~is_known_id("player_id")).selectExpr(
        *team_keys, "involved AS team_goals"
    )
    player_totals = counts.filter(is_known_id("player_id"))
    return lookup_join(player_totals, team_totals, team_keys, "inner").withColumn(
        "share", F.expr("involved / team_goals")
    )


def hat_tricks(goals: DataFrame) -> DataFrame:
    """Return each hat-trick (three or more goals in a match) with its first and last goal minute."""
    return (
        goals.filter(is_known_id("player_id") & ~is_own_goal())
        .withColumns(parse_goal_clock())
        .groupBy("match_id", "player_id", "date_unix")
        .agg(
            F.count("*").alias("goals"),
            F.count_if(is_penalty()).alias("penalties"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
        )
        .filter(F.col("goals") >= HAT_TRICK_GOALS)
    )


def player_form(goals: DataFrame) -> DataFrame:
    """Compute rolling 30-day goal involvements for each match in which a player scored or assisted.

    Each row also includes the time since the player's previous such match.

    Involvements are added to a cumulative sum at kickoff and subtracted 30 days later. Unlike a
    sliding window, a cumulative sum can be split across partitions at any point.
    """
    dated_credits = explode_goal_credits(goals.filter("date_unix IS NOT NULL"))
    per_match = materialize(
        aggregate_credits(dated_credits, "player_id", "match_id", "date_unix")
    )
    deltas_sql = f"""stack(2,
        date_unix, involvements, date_unix,
        date_unix + {FORM_DAYS * SECONDS_PER_DAY}, -involvements, NULL
    ) AS (date_unix, change, kickoff)"""
    deltas = (
        per_match.selectExpr("player_id", deltas_sql)
        .groupBy("player_id", "date_unix")
        .agg(F.sum("change").alias("change"), F.max("kickoff").alias("kickoff"))
    )
    running_totals = with_running_aggregates(
        assign_range_blocks(deltas, "player_id", ["date_unix"]),
        "player_id",
        ["date_unix"],
        F.col("block"),
        {"change": F.sum, "kickoff": F.max},
    )
    return lookup_join(
        per_match, running_totals, ["player_id", "date_unix"], "inner"
    ).selectExpr(
        *("player_id", "match_id", "date_unix", "involvements"),
        "change + zeroifnull(change_before) AS last_30_days",
        "date_unix - kickoff_before AS gap_seconds",
    )
