"""Internal consistency checks on the feed."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from goalmouth.functions.goals import is_known_id
from goalmouth.operators.joins import lookup_join
from goalmouth.operators.sequences import assign_range_blocks, with_lookback_columns
from goalmouth.operators.versions import first_per_key
from goalmouth.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from goalmouth.star.matches import GOAL_ARRAYS, build_match_versions

# Maps each change flag to the match record columns it compares.
_REVISION_COLUMNS = {
    "status_changed": ("status",),
    "kickoff_changed": ("date_unix",),
    "score_changed": ("homegoalcount", "awaygoalcount"),
    "goals_changed": ("home_listed", *GOAL_ARRAYS.values()),
}


def reconcile_scores(matches: DataFrame) -> DataFrame:
    """Return one row per match and failed score reconciliation rule (home, away or total)."""
    return (
        matches.selectExpr(
            "match_id",
            "competition_id",
            """stack(3,
                'home', homegoalcount, bigint(home_listed),
                'away', awaygoalcount, bigint(away_listed),
                'total', totalgoalcount, homegoalcount + awaygoalcount
            ) AS (rule, stated, found)""",
        )
        .filter("(stated = found) IS NOT TRUE")
        .select("match_id", "rule", "competition_id", "stated", "found")
    )


def find_match_revisions(match_docs: DataFrame) -> DataFrame:
    """Return each download that changed a match's status, kickoff, score or goals."""
    # Few matches have multiple versions, so filter to their ids first to avoid sorting the rest.
    revised_ids = (
        match_docs.groupBy(F.col("id").alias("match_id"))
        .agg(F.expr("min(record_id) < max(record_id) AS revised"))
        .filter("revised")
    )
    candidates = lookup_join(
        build_match_versions(match_docs), revised_ids, ["match_id"], "left_semi"
    )
    versions = first_per_key(candidates, ["record_id"], ["record_id"])

    def build_change_columns(window: WindowSpec) -> dict[str, Column]:
        tracked_values = {
            flag: F.struct(*columns) for flag, columns in _REVISION_COLUMNS.items()
        }
        return {
            "previous_record_id": F.lag("record_id").over(window),
            **{
                flag: value != F.lag(value).over(window)
                for flag, value in tracked_values.items()
            },
        }

    tracked_cols = [
        column for columns in _REVISION_COLUMNS.values() for column in columns
    ]
    versions = versions.select("match_id", "record_id", "batch_date", *tracked_cols)
    versions = assign_range_blocks(versions, "match_id", ["record_id"])
    return (
        with_lookback_columns(
            versions, "match_id", ["record_id"], F.col("block"), 1, build_change_columns
        )
        .filter(" OR ".join(_REVISION_COLUMNS))
        .select(
            "match_id",
            "record_id",
            "previous_record_id",
            "batch_date",
            *_REVISION_COLUMNS,
        )
    )


def find_duplicate_player_names(goals: DataFrame, players: DataFrame) -> DataFrame:
    """Return display names shared by several players, and the goals a ranking by name would merge."""
    goal_counts = goals.groupBy("player_id").agg(F.count("*").alias("scored"))
    return (
        players.filter("known_as IS NOT NULL")
        .join(goal_counts, "player_id", "left")
        .fillna({"scored": 0})
        .groupBy(F.col("known_as").alias("name"))
        .agg(
            F.expr("count(*) AS players"),
            F.expr("count_if(scored > 0) AS scorers"),
            F.expr("sum(scored) AS goals"),
            F.expr("min_by(player_id, struct(-scored, player_id)) AS top_player_id"),
            F.expr("max(scored) AS top_goals"),
        )
        .filter("players > 1")
    )


def check_referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count referencing rows, orphan rows and orphan keys for each populated foreign key."""

    def unpivot_foreign_keys(table: str) -> DataFrame:
        stack_rows = [
            f"'{name}', '{target}', {name}"
            for name, target in FOREIGN_KEYS[table].items()
        ]
        return tables[table].selectExpr(
            f"'{table}' AS table_name",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, target, key)",
        )

    def select_primary_keys(table: str) -> DataFrame:
        key = PRIMARY_KEYS[table]
        return tables[table].selectExpr(
            f"'{table}' AS target", f"{key} AS key", "true AS found"
        )

    group_cols = ["table_name", "column_name", "target"]
    targets = sorted(
        {
            target
            for foreign_keys in FOREIGN_KEYS.values()
            for target in foreign_keys.values()
        }
    )
    return (
        reduce(DataFrame.unionByName, map(unpivot_foreign_keys, FOREIGN_KEYS))
        .filter(is_known_id("key"))
        .groupBy(*group_cols, "key")
        .count()
        .join(
            reduce(DataFrame.unionByName, map(select_primary_keys, targets)),
            ["target", "key"],
            "left",
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(count) AS linked_rows"),
            F.expr("sum(if(found IS NULL, count, 0)) AS orphan_rows"),
            F.expr("count_if(found IS NULL) AS orphan_keys"),
        )
    )
