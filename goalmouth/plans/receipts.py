"""Post-load reconciliation reports, read back from the stored tables to verify consistency."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.functions.kickoff import month_label
from goalmouth.operators.joins import lookup_join
from goalmouth.star.lookups import with_kickoff, with_team_names
from goalmouth.star.matches import COMPLETE
from goalmouth.star.store import StarStore

_RESULT_COLUMNS = ("status", "date_unix", "homegoalcount", "awaygoalcount")


def dimension_coverage(store: StarStore) -> DataFrame:
    """Return each match's kickoff and teams, and how many of its goals join to a known player."""
    player_clubs = store.read("players").select(
        "player_id", "club_team_id", F.lit(True).alias("known")
    )
    goal_counts = (
        lookup_join(
            store.read("goals"), player_clubs, ["player_id"], spread_nulls_by="match_id"
        )
        .groupBy("match_id")
        .agg(
            F.count("*").alias("goals"),
            F.count("known").alias("known_goals"),
            F.count_distinct("club_team_id").alias("scorer_clubs"),
        )
    )
    matches = with_kickoff(store.read("matches"), store.read("time"))
    return (
        with_team_names(matches, store.read("teams"))
        .select("match_id", "ko_ts", "home_team", "away_team")
        .join(goal_counts, "match_id", "left")
        .fillna(0)
    )


def appended_matches(store: StarStore) -> DataFrame:
    """Return each match's source batch and its row counts in ``goals`` and ``time``."""
    goal_counts = (
        store.read("goals").groupBy("match_id").agg(F.count("*").alias("goal_rows"))
    )
    kickoff_counts = (
        store.read("time").groupBy("date_unix").agg(F.count("*").alias("time_rows"))
    )
    matches = store.read_stored("matches").join(goal_counts, "match_id", "left")
    return (
        lookup_join(matches, kickoff_counts, ["date_unix"], spread_nulls_by="match_id")
        .select("match_id", "batch_date", *_RESULT_COLUMNS, "goal_rows", "time_rows")
        .fillna(0, ["goal_rows", "time_rows"])
    )


def merged_matches(store: StarStore) -> DataFrame:
    """Return each match's stored version and its home and away row counts in ``goals``."""
    goal_counts = (
        store.read("goals")
        .groupBy("match_id")
        .agg(
            F.count_if(F.col("side") == "home").alias("home_goal_rows"),
            F.count_if(F.col("side") == "away").alias("away_goal_rows"),
        )
    )
    return (
        store.read_stored("matches")
        .select("match_id", "record_id", *_RESULT_COLUMNS)
        .join(goal_counts, "match_id", "left")
        .fillna(0, ["home_goal_rows", "away_goal_rows"])
    )


def rows_per_month(store: StarStore) -> DataFrame:
    """Count ``matches``, ``goals`` and ``time`` rows and distinct goal ids per kickoff month."""

    def group_by_month(table: str):
        return store.read(table).groupBy(month_label().alias("month"))

    counts = (
        group_by_month("matches")
        .agg(F.count("*").alias("match_rows"))
        .unionByName(group_by_month("time").agg(F.count("*").alias("time_rows")), True)
        .unionByName(
            group_by_month("goals").agg(
                F.count("*").alias("goal_rows"),
                F.count_distinct("goal_id").alias("goal_ids"),
            ),
            allowMissingColumns=True,
        )
    )
    count_cols = ("match_rows", "goal_rows", "time_rows", "goal_ids")
    return counts.groupBy("month").agg(
        *[F.zeroifnull(F.sum(c)).alias(c) for c in count_cols]
    )


def coverage_per_month(store: StarStore) -> DataFrame:
    """Count stored rows per kickoff month, and how many join to a known home team or scorer."""
    home_teams = store.read("teams").selectExpr("team_id AS homeid", "1 AS known_hosts")
    scorers = store.read("players").selectExpr("player_id", "1 AS known_goals")
    matches = lookup_join(
        store.read("matches"), home_teams, ["homeid"], spread_nulls_by="match_id"
    )
    goals = lookup_join(
        store.read("goals"), scorers, ["player_id"], spread_nulls_by="match_id"
    )
    complete_expr = f"int(status = '{COMPLETE}') AS complete_matches"
    indicator_dfs = [
        matches.selectExpr(
            "date_unix", "1 AS match_rows", complete_expr, "known_hosts"
        ),
        goals.selectExpr("date_unix", "1 AS goal_rows", "known_goals"),
        store.read("time").selectExpr("date_unix", "1 AS time_rows"),
    ]
    indicators = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), indicator_dfs
    )
    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in indicators.columns[1:]]
    return indicators.groupBy(month_label().alias("month")).agg(*totals)


def refreshed_members(store: StarStore) -> DataFrame:
    """Return every stored team and player with the date of the last daily run that refreshed it."""
    teams = store.read_stored("teams").selectExpr(
        "'team'", "team_id", "name", "country", "bigint(NULL)", "batch_date"
    )
    players = store.read_stored("players").selectExpr(
        "'player'", "player_id", "known_as", "nationality", "club_team_id", "batch_date"
    )
    columns = ("kind", "id", "name", "country", "club_team_id", "refreshed_on")
    return teams.union(players).toDF(*columns)


def stored_goals(store: StarStore) -> DataFrame:
    """Return every stored goal with its match's status and kickoff; goalless matches get one row."""
    goals = store.read_stored("goals").select(
        "match_id", "side", "side_no", "player_id", "time"
    )
    matches = with_kickoff(store.read("matches"), store.read("time"))
    return matches.join(goals, "match_id", "left").select(
        *goals.columns, "status", "ko_ts"
    )
