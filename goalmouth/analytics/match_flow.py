"""Match progression reports based on the sequence of goals.

Running-score windows are partitioned by match, so each covers a single source document. Current
match records are already partitioned by match, so these windows need no additional shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goalmouth.functions.goals import (
    parse_goal_clock,
    is_own_goal,
    is_known_id,
    points_for_margin,
)
from goalmouth.star.goals import explode_goals, number_goals
from goalmouth.star.matches import (
    by_side,
    filter_completed,
    filter_played,
    explode_team_results,
)

FULL_TIME = 90
BAND_MINUTES = 15

# Final goal difference from the perspective of the side credited with the goal.
_FINAL_MARGIN_SQL = "if(side = 'home', 1, -1) * (homegoalcount - awaygoalcount)"


def _filter_matches_with_all_goals(matches: DataFrame) -> DataFrame:
    return filter_played(matches).filter(
        "home_listed = homegoalcount AND away_listed = awaygoalcount"
    )


def with_running_score(goals: DataFrame) -> DataFrame:
    """Add the score after each numbered goal, dropping matches with an unparseable goal time."""
    match_window = Window.partitionBy("match_id").orderBy("goal_no")
    running_window = match_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = match_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "home_score": F.count_if(F.col("side") == "home")
        .over(running_window)
        .cast("int"),
        "away_score": F.count_if(F.col("side") == "away")
        .over(running_window)
        .cast("int"),
        "_readable": F.count("minute").over(full_window)
        == F.count("side").over(full_window),
    }
    return goals.withColumns(columns).filter("_readable").drop("_readable")


def running_score(goals: DataFrame) -> DataFrame:
    """Return the score after each numbered goal and classify the goal's effect on the lead."""
    lead = F.expr("if(side = 'home', home_score - away_score, away_score - home_score)")
    effect = (
        F.when(F.col("goal_no") == 1, "opener")
        .when(lead < 0, "pulls_back")
        .when(lead == 0, "equaliser")
        .when(lead == 1, "go_ahead")
        .otherwise("extends")
    )
    return (
        with_running_score(goals)
        .select("match_id", "goal_no", "side", "player_id", "home_score", "away_score")
        .withColumn("effect", effect)
    )


def comeback_record(matches: DataFrame) -> DataFrame:
    """Count each team's comebacks and lost leads, using only matches with all goals listed."""
    match_leads = (
        with_running_score(
            number_goals(_filter_matches_with_all_goals(matches), keep_goalless=True)
        )
        .groupBy("match_id", "homeid", "awayid", "homegoalcount", "awaygoalcount")
        .agg(
            F.expr("bool_or(home_score > away_score) AS home_led"),
            F.expr("bool_or(home_score < away_score) AS away_led"),
        )
    )
    lead_flags = {
        "led": by_side("home_led", "away_led"),
        "trailed": by_side("away_led", "home_led"),
    }
    return (
        explode_team_results(match_leads)
        .withColumns(lead_flags)
        .groupBy("team_id")
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("count_if(trailed) AS trailed"),
            F.expr("count_if(trailed AND won) AS comeback_wins"),
            F.expr("count_if(trailed AND drawn) AS comeback_draws"),
            F.expr("count_if(led) AS led"),
            F.expr("count_if(led AND NOT won) AS leads_lost"),
        )
    )


def match_winning_scorers(matches: DataFrame) -> DataFrame:
    """Count each player's winning goals: those that took the winner past the loser's final score."""
    decided_matches = filter_completed(matches).filter(
        """least(homegoalcount, awaygoalcount) >= 0 AND (
            homegoalcount > awaygoalcount AND home_listed = homegoalcount
            OR awaygoalcount > homegoalcount AND away_listed = awaygoalcount)"""
    )
    winning_side_goals = number_goals(decided_matches).filter(
        "(side = 'home') = (homegoalcount > awaygoalcount)"
    )
    return (
        with_running_score(winning_side_goals)
        .filter("home_score + away_score = least(homegoalcount, awaygoalcount) + 1")
        .filter(is_known_id("player_id") & ~is_own_goal())
        .groupBy("player_id")
        .agg(
            F.count("*").alias("winning_goals"),
            F.count_if(F.col("minute") >= FULL_TIME).alias("late_winners"),
        )
    )


def points_won_by_scorers(matches: DataFrame) -> DataFrame:
    """Compute the points each player's teams would have dropped without that player's goals."""
    per_match = (
        explode_goals(_filter_matches_with_all_goals(matches))
        .filter(is_known_id("player_id") & ~is_own_goal())
        .withColumn("margin", F.expr(_FINAL_MARGIN_SQL))
        .groupBy("match_id", "side", "margin", "player_id")
        .agg(F.count("*").alias("goals"))
    )
    margin = F.col("margin")
    return (
        per_match.withColumn(
            "gained",
            points_for_margin(margin) - points_for_margin(margin - F.col("goals")),
        )
        .groupBy("player_id")
        .agg(
            F.expr("sum(goals) AS goals"),
            F.expr("count_if(gained > 0) AS decisive_matches"),
            F.expr("sum(gained) AS points_won"),
        )
    )


def first_goal_impact(matches: DataFrame) -> DataFrame:
    """Aggregate match outcomes for the team that scored first, by competition and side."""
    return (
        with_running_score(
            number_goals(
                _filter_matches_with_all_goals(matches).filter(
                    "competition_id IS NOT NULL"
                )
            )
        )
        .filter("goal_no = 1")
        .withColumn("margin", F.expr(_FINAL_MARGIN_SQL))
        .groupBy("competition_id", "side")
        .agg(
            F.expr("count(*) AS scored_first"),
            F.expr("count_if(margin > 0) AS won"),
            F.expr("count_if(margin = 0) AS drawn"),
            F.expr("count_if(margin < 0) AS lost"),
            F.expr("avg(minute) AS mean_minute"),
        )
    )


def goal_timing_profile(goals: DataFrame) -> DataFrame:
    """Count each competition's goals in 15-minute bands.

    Stoppage-time goals count towards the band that the stoppage time extends.
    """
    minute = F.col("minute")
    band = F.when(minute.isNull(), "unknown").when(
        minute <= BAND_MINUTES, f"0-{BAND_MINUTES}"
    )
    for end in range(2 * BAND_MINUTES, FULL_TIME + 1, BAND_MINUTES):
        band = band.when(minute <= end, f"{end - BAND_MINUTES + 1}-{end}")
    return (
        goals.withColumns(parse_goal_clock())
        .groupBy("competition_id", band.otherwise(f"{FULL_TIME + 1}+").alias("band"))
        .agg(
            F.expr("count(*) AS goals"), F.expr("count_if(added > 0) AS stoppage_goals")
        )
        .withColumn(
            "share", F.expr("goals / sum(goals) OVER (PARTITION BY competition_id)")
        )
    )
