"""Dimension lookups for matches and goals. By default, no rows are dropped or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.functions.goals import is_known_id
from goalmouth.operators.joins import lookup_join


def with_kickoff(rows: DataFrame, time_dim: DataFrame, how: str = "left") -> DataFrame:
    """Add ``ko_ts``. An inner join drops matches that have no kickoff."""
    kickoffs = time_dim.select("date_unix", "ko_ts")
    return lookup_join(rows, kickoffs, ["date_unix"], how, spread_nulls_by="match_id")


def with_team_names(rows: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``home_team`` and ``away_team``."""
    for join_key, name_col in (("homeid", "home_team"), ("awayid", "away_team")):
        names = teams.select(
            F.col("team_id").alias(join_key), F.col("name").alias(name_col)
        )
        rows = lookup_join(rows, names, [join_key], spread_nulls_by="match_id")
    return rows


def with_names(matches: DataFrame, teams: DataFrame, players: DataFrame) -> DataFrame:
    """Add the ID-to-name maps ``team_names`` and ``player_names`` to match records.

    The maps cover both teams and all scorers and assisters. A single lookup join resolves the names
    using only the IDs rather than full records. Missing assister IDs are not looked up.
    """
    stack_args = (
        "false, array_union(goal_scorers, goal_assisters), true, array(homeid, awayid)"
    )
    lookup_keys = (
        matches.selectExpr("match_id", f"stack(2, {stack_args}) AS (is_team, ids)")
        .select("match_id", "is_team", F.explode(F.array_distinct("ids")).alias("id"))
        .filter(F.col("is_team") | is_known_id("id"))
    )
    names = teams.selectExpr("true AS is_team", "team_id AS id", "name").union(
        player_names(players).selectExpr("false", "player_id", "name")
    )
    # The lookup table grows with the matches, so use a sort-merge join instead of a broadcast.
    resolved = lookup_join(lookup_keys, names.hint("merge"), ["id", "is_team"], "inner")
    map_sql = "map_from_entries(collect_list(struct(id, name)) FILTER (WHERE {})) AS {}".format
    maps = [
        F.expr(map_sql("is_team", "team_names")),
        F.expr(map_sql("NOT is_team", "player_names")),
    ]
    # Shuffle before aggregating: a task rarely has two names for the same match, and plain rows are
    # smaller than single-element lists.
    name_maps = resolved.repartition("match_id").groupBy("match_id").agg(*maps)
    return matches.join(name_maps.hint("merge"), "match_id", "left")


def player_names(players: DataFrame) -> DataFrame:
    """Return each player's ``player_id`` and display ``name``."""
    return players.select("player_id", F.col("known_as").alias("name"))
