"""Team performance reports. Only played matches are included, so a suspended 0-0 is not a draw."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from goalmouth.functions.kickoff import SECONDS_PER_DAY, month_label
from goalmouth.functions.poisson import MAX_GOALS, poisson_pmf, poisson_prob_below
from goalmouth.operators.joins import lookup_join
from goalmouth.operators.ranking import with_shared_rank
from goalmouth.operators.sequences import (
    assign_range_blocks,
    with_lookback_columns,
    compute_streaks,
)
from goalmouth.operators.versions import first_per_key
from goalmouth.star.goals import explode_goal_credits
from goalmouth.star.matches import by_side, filter_played, explode_team_results

FORM_MATCHES = 5

_MATCH_ORDER_COLUMNS = ["date_unix", "match_id"]


def _record() -> list[Column]:
    return [
        F.expr("count(*) AS played"),
        F.expr("count_if(won) AS won"),
        F.expr("count_if(drawn) AS drawn"),
        F.expr("count_if(lost) AS lost"),
        F.expr("sum(goals_for) AS goals_for"),
        F.expr("sum(goals_against) AS goals_against"),
    ]


def _get_dated_results(matches: DataFrame) -> DataFrame:
    return explode_team_results(filter_played(matches).filter("date_unix IS NOT NULL"))


def team_performance(matches: DataFrame, teams: DataFrame) -> DataFrame:
    """Return each team's win/draw/loss record, with goals and expected goals for and against."""
    totals = (
        explode_team_results(filter_played(matches))
        .groupBy("team_id")
        .agg(
            *_record(),
            F.sum(F.zeroifnull(by_side("team_a_xg", "team_b_xg"))).alias("xg_for"),
            F.sum(F.zeroifnull(by_side("team_b_xg", "team_a_xg"))).alias("xg_against"),
        )
    )
    return totals.join(teams, "team_id", "left").select(
        "team_id", "name", *totals.columns[1:]
    )


def team_months(
    matches: DataFrame, goals: DataFrame, teams: DataFrame, players: DataFrame
) -> DataFrame:
    """Return each team's monthly totals and its player with the most goal involvements."""
    month = month_label().alias("month")
    keys = ["month", "team_id"]
    sums = [
        F.sum(name).alias(name) for name in ("goals_for", "goals_against", "points")
    ]
    totals = (
        _get_dated_results(matches)
        .groupBy(month, "team_id")
        .agg(F.expr("count(*) played"), *sums)
    )
    played_goals = goals.join(filter_played(matches), "match_id", "left_semi")
    involvements = (
        explode_goal_credits(played_goals, own_goals=True)
        .groupBy(month, "team_id", "player_id")
        .count()
    )
    top_players = first_per_key(involvements, keys, ["count DESC", "player_id"])
    top_players = lookup_join(
        top_players, players.select("player_id", "known_as"), ["player_id"]
    )
    return lookup_join(
        totals.join(top_players, keys, "left"), teams, ["team_id"]
    ).selectExpr(
        *keys,
        "name AS team_name",
        *totals.columns[2:],
        "player_id AS top_player_id",
        "known_as AS top_player_name",
        "zeroifnull(count) AS top_involvements",
    )


def league_table(matches: DataFrame) -> DataFrame:
    """Rank the teams in each competition by points, goal difference and goals scored."""
    totals = (
        explode_team_results(
            filter_played(matches).filter("competition_id IS NOT NULL")
        )
        .groupBy("competition_id", "team_id")
        .agg(*_record(), F.sum("points").alias("points"))
    )
    return with_shared_rank(
        totals.withColumn("difference", F.expr("goals_for - goals_against")),
        ["competition_id"],
        ["points", "difference", "goals_for"],
        "place",
    ).select(*totals.columns, "place")


def team_form(matches: DataFrame, length: int = FORM_MATCHES) -> DataFrame:
    """Return each team's last ``length`` results (oldest first) and rest days before each match."""
    result = F.expr(
        "if(goals_for > goals_against, 'W', if(goals_for = goals_against, 'D', 'L'))"
    )
    results = _get_dated_results(matches).select(
        "team_id",
        *_MATCH_ORDER_COLUMNS,
        "goals_for",
        "goals_against",
        "points",
        result.alias("result"),
    )

    def build_form_columns(window: WindowSpec) -> dict[str, Column]:
        lookback_window = window.rowsBetween(-length, -1)
        lagged_results = [
            F.lag("result", offset).over(window) for offset in range(length, 0, -1)
        ]
        return {
            "form": F.concat_ws("", *lagged_results),
            "form_points": F.zeroifnull(F.sum("points").over(lookback_window)),
            "form_goals_for": F.zeroifnull(F.sum("goals_for").over(lookback_window)),
            "form_goals_against": F.zeroifnull(
                F.sum("goals_against").over(lookback_window)
            ),
            "rest_days": F.floor(
                (F.col("date_unix") - F.lag("date_unix").over(window)) / SECONDS_PER_DAY
            ),
        }

    results = assign_range_blocks(results, "team_id", _MATCH_ORDER_COLUMNS)
    return with_lookback_columns(
        results,
        "team_id",
        _MATCH_ORDER_COLUMNS,
        F.col("block"),
        length,
        build_form_columns,
    ).drop("date_unix", "goals_for", "goals_against", "points", "block")


def team_streaks(matches: DataFrame) -> DataFrame:
    """Return each team's longest win, unbeaten and scoring streaks, and current unbeaten streak."""
    conditions = {
        "wins": F.col("won"),
        "unbeaten": ~F.col("lost"),
        "scoring": F.col("goals_for") > 0,
    }
    results = _get_dated_results(matches).select(
        "team_id", *_MATCH_ORDER_COLUMNS, "won", "lost", "goals_for"
    )
    results = assign_range_blocks(results, "team_id", _MATCH_ORDER_COLUMNS)
    streaks = compute_streaks(
        results, "team_id", _MATCH_ORDER_COLUMNS, F.col("block"), conditions
    )
    return streaks.select(
        "team_id",
        "longest_wins",
        "longest_unbeaten",
        "longest_scoring",
        "current_unbeaten",
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the record of each pair of teams that have met, from the lower id's perspective."""
    return (
        explode_team_results(filter_played(matches))
        .filter("team_id < opponent_id")
        .groupBy(
            F.expr("team_id AS low_team_id"), F.expr("opponent_id AS high_team_id")
        )
        .agg(
            F.expr("count(*) AS meetings"),
            F.expr("count_if(won) AS low_wins"),
            F.expr("count_if(drawn) AS draws"),
            F.expr("count_if(lost) AS high_wins"),
            F.expr("sum(goals_for) AS low_goals"),
            F.expr("sum(goals_against) AS high_goals"),
            F.expr("max(struct(date_unix, match_id)).match_id AS last_match_id"),
        )
    )


def xg_expected_points(matches: DataFrame) -> DataFrame:
    """Return actual points and xG-based expected points for each competition and team.

    Both sides' goals are modelled as independent Poisson variables with their xG as means. The
    exploded rows, one per possible goal count, are partially aggregated before the shuffle.
    """
    xg_matches = filter_played(matches).filter(
        "competition_id IS NOT NULL AND team_a_xg > 0 AND team_b_xg > 0"
    )
    xg_columns = {
        "xg": by_side("team_a_xg", "team_b_xg"),
        "xga": by_side("team_b_xg", "team_a_xg"),
    }
    points_given_goals = 3 * poisson_prob_below("n", "xga") + poisson_pmf("n", "xga")
    return (
        explode_team_results(xg_matches)
        .withColumns(xg_columns)
        .selectExpr("*", f"explode(sequence(0, {MAX_GOALS})) AS n")
        .groupBy("competition_id", "team_id")
        .agg(
            F.expr("count_if(n = 0) AS matches"),
            F.expr("sum(points) FILTER (WHERE n = 0) AS points"),
            F.sum(poisson_pmf("n", "xg") * points_given_goals).alias("expected_points"),
            F.expr("sum(goals_for) FILTER (WHERE n = 0) AS goals"),
            F.expr("sum(xg) FILTER (WHERE n = 0) AS xg"),
        )
    )
