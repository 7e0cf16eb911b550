"""Entry points that run each report on a directory of feed tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from goalmouth.analytics import (
    fixtures,
    match_flow,
    scorers,
    scouting,
    sketches,
    summaries,
    teams,
)
from goalmouth.feed import Feed
from goalmouth.functions.goals import OWN_GOAL_MARKER
from goalmouth.sources.scratch import create_scratch_folder
from goalmouth.star.goals import number_goals

DEFAULT_COMPETITION = 1625
DEFAULT_DAY = date(2022, 2, 6)


def match_details(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Return the teams, score, stadium and kickoff of every match, or a ten-row preview."""
    details = fixtures.match_details(Feed(spark, data_dir).matches)
    return fixtures.preview_matches(details) if preview else details


def competition_fixtures(
    spark: SparkSession, data_dir: str, competition_id: int = DEFAULT_COMPETITION
) -> DataFrame:
    """Return the fixtures of one competition."""
    return fixtures.competition_fixtures(
        Feed(spark, data_dir).table("match_docs"), competition_id
    )


def matches_on_day(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the matches that kick off on one UTC day."""
    return fixtures.matches_on_day(Feed(spark, data_dir).table("match_docs"), day)


def high_scoring_matches(
    spark: SparkSession, data_dir: str, min_goals: int = fixtures.HIGH_SCORING_GOALS
) -> DataFrame:
    """Return high-scoring matches (three or more goals by default) with their scorelines."""
    return fixtures.high_scoring_matches(Feed(spark, data_dir).matches, min_goals)


def goal_star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every goal with its match, kickoff, scorer, assister and both teams."""
    feed = Feed(spark, data_dir)
    return fixtures.goal_star_view(feed.matches, feed.teams, feed.players)


def top_scorers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the player names with the most goals."""
    feed = Feed(spark, data_dir)
    return scorers.top_scorers(feed.goals, feed.players, k)


def goal_involvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all players by goals plus assists."""
    feed = Feed(spark, data_dir)
    return scorers.goal_involvement(feed.goals, feed.players)


def competition_top_scorers(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top scorers in each competition."""
    feed = Feed(spark, data_dir)
    return scorers.competition_top_scorers(feed.goals, feed.players, k)


def player_goal_kinds(
    spark: SparkSession, data_dir: str, own_goal_marker: str = OWN_GOAL_MARKER
) -> DataFrame:
    """Count each scorer's regular goals, penalties, own goals, and home and away goals."""
    return scorers.player_goal_kinds(Feed(spark, data_dir).goals, own_goal_marker)


def assist_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the goals each pair of players combined for as scorer and assister."""
    return scorers.assist_partnerships(Feed(spark, data_dir).goals)


def team_goal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each team's goals that each player scored or assisted."""
    return scorers.team_goal_share(Feed(spark, data_dir).goals)


def hat_tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match in which one player scored three or more goals."""
    return scorers.hat_tricks(Feed(spark, data_dir).goals)


def player_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's goals plus assists over a rolling 30-day window."""
    return scorers.player_form(Feed(spark, data_dir).goals)


def involvement_per_90(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goals plus assists per 90 minutes for every player season."""
    feed = Feed(spark, data_dir)
    season_totals = scouting.compute_season_totals(
        feed.goals, feed.table("player_seasons")
    )
    return scouting.involvement_per_90(season_totals)


def scouting_shortlist(
    spark: SparkSession,
    data_dir: str,
    max_age: int = scouting.PROSPECT_MAX_AGE,
    k: int = scouting.SHORTLIST_LENGTH,
) -> DataFrame:
    """Return the top young regular players in each position by goal involvements per 90."""
    feed = Feed(spark, data_dir)
    season_totals = scouting.compute_season_totals(
        feed.goals, feed.table("player_seasons")
    )
    return scouting.scouting_shortlist(season_totals, feed.players, max_age, k)


def player_club_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's club history."""
    return scouting.player_club_spells(Feed(spark, data_dir).table("player_seasons"))


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player transfers by source and destination club."""
    return scouting.transfer_flows(player_club_spells(spark, data_dir))


def squad_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each club's squad size, mean age, height and weight, and foreign player count."""
    feed = Feed(spark, data_dir)
    return scouting.squad_profile(feed.players, feed.teams)


def team_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's results, goals and expected goals."""
    feed = Feed(spark, data_dir)
    return teams.team_performance(feed.matches, feed.teams)


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings of every competition."""
    return teams.league_table(Feed(spark, data_dir).matches)


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's previous five results and days of rest before every match."""
    return teams.team_form(Feed(spark, data_dir).matches)


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest winning, unbeaten and scoring streaks."""
    return teams.team_streaks(Feed(spark, data_dir).matches)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record of every pair of teams that have played each other."""
    return teams.head_to_head(Feed(spark, data_dir).matches)


def xg_expected_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's actual points with its xG-based expected points."""
    return teams.xg_expected_points(Feed(spark, data_dir).matches)


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score after each goal and its effect, such as opener, equaliser or go-ahead."""
    return match_flow.running_score(number_goals(Feed(spark, data_dir).matches))


def comeback_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's comebacks and lost leads."""
    return match_flow.comeback_record(Feed(spark, data_dir).matches)


def match_winning_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each player's match-winning goals."""
    return match_flow.match_winning_scorers(Feed(spark, data_dir).matches)


def points_won_by_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the league points gained from each player's goals."""
    return match_flow.points_won_by_scorers(Feed(spark, data_dir).matches)


def first_goal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often the side that scores first goes on to win, per competition."""
    return match_flow.first_goal_impact(Feed(spark, data_dir).matches)


def goal_timing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each competition's goals in 15-minute bands."""
    return match_flow.goal_timing_profile(Feed(spark, data_dir).goals)


def goals_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and goals by day, month and year."""
    return summaries.goals_by_calendar(Feed(spark, data_dir).matches)


def goals_by_nationality_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count goals and scorers by nationality and position."""
    feed = Feed(spark, data_dir)
    return summaries.goals_by_nationality_position(feed.goals, feed.players)


def kickoff_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean goals and attendance by kickoff weekday and hour."""
    return summaries.kickoff_slot_profile(Feed(spark, data_dir).matches)


def league_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team count, scoring rate and home advantage of each league season."""
    feed = Feed(spark, data_dir)
    return summaries.league_season_summary(feed.matches, feed.table("league_docs"))


def stadium_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and maximum attendance of every stadium."""
    return summaries.stadium_attendance(Feed(spark, data_dir).matches)


def approx_distinct_scorers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly HyperLogLog sketches and estimate the distinct scorers in each period."""
    path = f"{output_dir or create_scratch_folder(spark, 'sketches')}/monthly_scorers"
    sketches.write_monthly_scorer_sketches(Feed(spark, data_dir).goals, path)
    return sketches.estimate_distinct_scorers(spark, path)


def approx_match_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate attendance and xG quantiles, per competition and overall."""
    return sketches.match_quantiles(Feed(spark, data_dir).matches)
