"""Compute opponent-adjusted team ratings from match results.

Matches are pre-aggregated per pair of teams, so the iterations never rescan them.
"""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.functions.kickoff import month_label
from goalmouth.operators.graphs import (
    ITERATION_SETTINGS,
    JOINS_PER_JOB,
    joining_to_edges,
)
from goalmouth.operators.joins import lookup_join
from goalmouth.session import bind_to_session, clone_session
from goalmouth.sources.scratch import materialize, materialize_and_measure
from goalmouth.star.matches import filter_played, explode_team_results

ELO_INITIAL_RATING = 1500
ELO_K_FACTOR = 20
ELO_SCALE = 400

STRENGTH_ITERATIONS = 10

_MONTHS_PER_JOB = 3


def compute_elo_ratings(matches: DataFrame) -> DataFrame:
    """Compute each team's final and peak Elo rating, updated at the end of every UTC month.

    All matches in a month are rated as one batch, using the ratings at the start of that month.
    Pairings are partitioned by month, so each step reads only its own partition. Ratings use a
    sort-merge join, because a broadcast would collect all of them on the driver for every month.
    """
    pairings = materialize(
        explode_team_results(filter_played(matches).filter("date_unix IS NOT NULL"))
        .groupBy("team_id", "opponent_id", month_label())
        .agg(F.count("*"), F.expr("count_if(won) + count_if(drawn) / 2"))
        .toDF("source", "target", "month", "meetings", "score"),
        partition="month",
    )
    months = sorted(row.month for row in pairings.select("month").distinct().collect())
    teams = materialize(
        pairings.groupBy("source").agg(F.sum("meetings").alias("matches"))
    )
    ratings = teams.selectExpr(
        "source", f"{ELO_INITIAL_RATING}D AS rating", f"{ELO_INITIAL_RATING}D AS peak"
    )
    pairings = bind_to_session(
        pairings, clone_session(matches.sparkSession, ITERATION_SETTINGS)
    )
    for month_batch in batched(months, _MONTHS_PER_JOB):
        for month in month_batch:
            ratings = _update_ratings_for_month(
                ratings, pairings.filter(F.col("month") == month), teams
            )
        ratings = materialize(ratings)
    return teams.join(ratings.hint("merge"), "source").withColumnRenamed(
        "source", "team_id"
    )


def _update_ratings_for_month(
    ratings: DataFrame, pairings: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return the ``rating`` and ``peak`` of all ``teams`` after applying one month of pairings."""
    # Add a zero-match self-pairing for each team so that inactive teams keep their ratings.
    self_pairings = teams.selectExpr("source", "source", "0L", "0D")
    pairings = pairings.select("source", "target", "meetings", "score").union(
        self_pairings
    )
    # A pairing has one row per team, so the opponent's rating is the sum minus the team's own.
    pair_sum = "sum(rating) OVER (PARTITION BY least(source, target), greatest(source, target))"
    expected_score = f"meetings / (1 + pow(10, (opponent - rating) / {ELO_SCALE}))"
    rating = f"max(rating) + {ELO_K_FACTOR} * sum(score - {expected_score})"
    agg_exprs = [
        F.expr(f"{rating} AS rating"),
        F.expr(f"greatest(max(peak), {rating}) AS peak"),
    ]
    return (
        lookup_join(pairings, ratings.hint("merge"), ["source"])
        .selectExpr("*", f"{pair_sum} - rating AS opponent")
        .groupBy("source")
        .agg(*agg_exprs)
    )


def compute_team_strengths(
    matches: DataFrame, iterations: int = STRENGTH_ITERATIONS
) -> DataFrame:
    """Fit multiplicative attack and defence strengths for each team, where 1 is average.

    Attack is goals scored relative to the opponents' defence (higher is better), and defence is
    goals conceded relative to the opponents' attack (lower is better). The two are fitted
    alternately, each smoothed with one average pseudo-match.
    """
    pairings, stats = materialize_and_measure(
        explode_team_results(filter_played(matches))
        .groupBy(F.col("opponent_id").alias("source"), F.col("team_id").alias("target"))
        .agg(
            F.count("*").alias("meetings"),
            F.sum("goals_for").alias("goals_for"),
            F.sum("goals_against").alias("goals_against"),
        ),
        F.expr("try_divide(sum(goals_for), sum(meetings)) AS mean_goals"),
    )
    teams = pairings.groupBy("source").agg(F.sum("meetings").alias("matches"))
    attack = defence = teams.select("source", F.lit(1.0).alias("strength"))

    with joining_to_edges(pairings) as join_edges:

        def update_strengths(goals_col: str, opponents: DataFrame) -> DataFrame:
            smoothed_goals = F.sum(goals_col) / stats["mean_goals"] + 1
            strength = smoothed_goals / F.expr("1 + sum(meetings * strength)")
            return (
                join_edges(opponents)
                .groupBy("target")
                .agg(strength)
                .toDF("source", "strength")
            )

        for remaining in reversed(range(iterations if stats["mean_goals"] else 0)):
            attack = update_strengths("goals_for", defence)
            if remaining % (JOINS_PER_JOB // 2) == 0:
                attack = materialize(attack)
            defence = update_strengths("goals_against", attack)
        strengths = teams.join(attack.toDF("source", "attack"), "source").join(
            defence.toDF("source", "defence"), "source"
        )
        return materialize(strengths.withColumnRenamed("source", "team_id"))
