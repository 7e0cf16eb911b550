"""Match and goal aggregates by date, competition, stadium and player attributes."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmouth.analytics.fixtures import HIGH_SCORING_GOALS
from goalmouth.functions.goals import is_penalty
from goalmouth.functions.kickoff import kickoff_date, kickoff_hour, kickoff_weekday
from goalmouth.operators.joins import lookup_join
from goalmouth.operators.sequences import assign_range_blocks, with_running_aggregates
from goalmouth.operators.versions import first_per_key, latest_first_order
from goalmouth.star.dimensions import league_seasons
from goalmouth.star.matches import filter_completed, filter_played, explode_team_results


def _grouping_level(labels: Mapping[int, str]) -> Column:
    """Map ``grouping_id()`` to a subtotal label. Each set bit marks a rolled-up column."""
    cases = " ".join(
        f"WHEN {grouping_id} THEN '{label}'" for grouping_id, label in labels.items()
    )
    return F.expr(f"CASE grouping_id() {cases} END AS level")


def goals_by_calendar(matches: DataFrame) -> DataFrame:
    """Roll up completed matches and listed goals by UTC day, month and year, with a grand total."""
    per_day = (
        filter_completed(matches)
        .filter("date_unix IS NOT NULL")
        .groupBy(kickoff_date().alias("date"))
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("sum(home_listed + away_listed) AS goals"),
            F.expr("sum(home_listed) AS home_goals"),
        )
        .selectExpr(
            "*", "year(date) AS year", "month(date) AS month", "day(date) AS day"
        )
    )
    count_cols = ["matches", "goals", "home_goals"]
    return (
        per_day.rollup("year", "month", "day")
        .agg(
            _grouping_level(
                {0b000: "day", 0b001: "month", 0b011: "year", 0b111: "total"}
            ),
            *[F.sum(name).alias(name) for name in count_cols],
        )
        .selectExpr(
            "level",
            "year",
            "month",
            "day",
            *count_cols,
            "goals / matches AS goals_per_match",
        )
    )


def goals_by_nationality_position(goals: DataFrame, players: DataFrame) -> DataFrame:
    """Count goals and scorers by nationality and position, with subtotals and a grand total."""
    per_scorer = goals.groupBy("player_id").agg(
        F.count("*").alias("goals"), F.count_if(is_penalty()).alias("penalties")
    )
    return (
        per_scorer.join(players, "player_id")
        .cube("nationality", "position")
        .agg(
            _grouping_level(
                {0b00: "both", 0b01: "nationality", 0b10: "position", 0b11: "total"}
            ),
            F.sum("goals").alias("goals"),
            F.sum("penalties").alias("penalties"),
            F.count("*").alias("scorers"),
        )
        .select("level", "nationality", "position", "goals", "penalties", "scorers")
    )


def kickoff_slot_profile(matches: DataFrame) -> DataFrame:
    """Compute mean goals and attendance of completed matches by UTC kickoff weekday and hour."""
    return (
        filter_completed(matches)
        .filter("date_unix IS NOT NULL")
        .groupBy(kickoff_weekday().alias("weekday"), kickoff_hour().alias("hour"))
        .agg(
            F.expr("count(*) AS matches"),
            F.expr("count(DISTINCT competition_id) AS competitions"),
            F.expr("avg(if(totalgoalcount >= 0, totalgoalcount, NULL)) AS mean_goals"),
            F.expr("avg(if(attendance >= 0, attendance, NULL)) AS mean_attendance"),
        )
    )


def league_season_summary(matches: DataFrame, league_docs: DataFrame) -> DataFrame:
    """Return each competition's league name, team count, scoring rate and home advantage."""
    # Count each match once using its home row; away rows only affect the distinct team count.
    totals = (
        explode_team_results(
            filter_played(matches).filter("competition_id IS NOT NULL")
        )
        .withColumn("goals", F.expr("if(at_home, goals_for + goals_against, NULL)"))
        .groupBy("competition_id")
        .agg(
            F.expr("count_if(at_home) AS matches"),
            F.expr("count(DISTINCT team_id) AS teams"),
            F.expr("count_if(at_home AND won) AS home_wins"),
            F.expr("count_if(at_home AND drawn) AS draws"),
            F.expr("count_if(at_home AND lost) AS away_wins"),
            F.expr(f"count_if(goals >= {HIGH_SCORING_GOALS}) AS high_scoring"),
            F.expr("avg(goals) AS goals_per_match"),
        )
    )
    seasons = league_seasons(league_docs).withColumnRenamed("id", "competition_id")
    latest_seasons = first_per_key(
        seasons, ["competition_id"], latest_first_order(seasons)
    )
    return totals.join(latest_seasons, "competition_id", "left").select(
        "competition_id", "league_name", "country", "year", *totals.columns[1:]
    )


def stadium_attendance(matches: DataFrame) -> DataFrame:
    """Compute the exact median and maximum attendance of every stadium.

    The median is derived from the cumulative counts of an attendance histogram. Large histograms
    are split across tasks.
    """
    histogram = (
        filter_completed(matches)
        .filter("stadium_name <> ''")
        .withColumn("stadium_location", F.expr("nullif(stadium_location, '')"))
        .groupBy(
            F.struct("stadium_name", "stadium_location").alias("stadium"),
            F.expr("if(attendance >= 0, attendance, NULL) AS crowd"),
        )
        .agg(F.count("*").alias("matches"), F.min("match_id").alias("first_match"))
        .withColumn("counted", F.expr("if(crowd IS NULL, 0, matches)"))
    )
    histogram = assign_range_blocks(histogram, "stadium", ["crowd"])
    totals = histogram.groupBy("stadium").agg(F.sum("counted").alias("n"))
    cumulative_counts = with_running_aggregates(
        histogram, "stadium", ["crowd"], F.col("block"), {"counted": F.sum}
    )
    cumulative_counts = lookup_join(
        cumulative_counts.fillna({"counted_before": 0}), totals, ["stadium"]
    )
    is_median_bin = "n BETWEEN 2 * counted_before AND 2 * (counted_before + counted)"
    return cumulative_counts.groupBy(
        "stadium.stadium_name", "stadium.stadium_location"
    ).agg(
        F.expr("sum(matches) AS matches"),
        F.expr("sum(counted) AS counted"),
        F.expr(f"avg(if({is_median_bin}, crowd, NULL)) AS median_attendance"),
        F.expr("max(crowd) AS record_attendance"),
        F.expr("max_by(first_match, crowd) AS record_match_id"),
    )
