"""The goals fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmouth.functions.goals import (
    encode_clock,
    goal_id,
    is_own_goal,
    is_known_id,
    decode_clock,
)
from goalmouth.schemas import STORED_TABLE_SCHEMAS
from goalmouth.star.matches import GOAL_ARRAYS

_INVALID_CLOCK_SORT_KEY = 2**31 - 1


def explode_goals(matches: DataFrame) -> DataFrame:
    """Explode match records into one row per listed goal, covering both sides in a single pass.

    Each row has the goal fields, the match columns, the ``side`` and ``team_id`` awarded the goal,
    and its position ``side_no`` in that side's list. Duplicate goals are preserved.
    """
    indexed = matches.selectExpr("*", "posexplode(goal_scorers) AS (_index, _scorer)")
    return _select_goal_at_index(indexed, "_scorer")


def number_goals(matches: DataFrame, keep_goalless: bool = False) -> DataFrame:
    """Explode like ``explode_goals``, adding ``minute``, ``added`` and a chronological ``goal_no``.

    Clock values sort numerically (7, 45, 45+3, 46, 100), with invalid values last. Ties are broken
    by side (home first) and then list position, so numbering is deterministic. Goals are sorted
    within each match's array before exploding to avoid a shuffle.

    With ``keep_goalless``, a match without goals produces one row with null goal columns.
    """

    def build_sort_key(clock: Column, index: Column) -> Column:
        encoded_clock = F.coalesce(encode_clock(clock), F.lit(_INVALID_CLOCK_SORT_KEY))
        return F.struct(encoded_clock.alias("reading"), index.alias("index"))

    explode_fn = F.posexplode_outer if keep_goalless else F.posexplode
    sorted_goals = explode_fn(F.sort_array(F.transform("goal_clocks", build_sort_key)))
    indexed = matches.select("*", sorted_goals.alias("_rank", "_place")).withColumns(
        {
            "_index": F.col("_place.index"),
            "goal_no": F.expr("_rank + 1"),
            **decode_clock(
                F.expr(f"nullif(_place.reading, {_INVALID_CLOCK_SORT_KEY})")
            ),
        }
    )
    return _select_goal_at_index(indexed, "_rank", "_place")


def _select_goal_at_index(matches: DataFrame, *drop_cols: str) -> DataFrame:
    def case_by_side(home: str, away: str) -> str:
        return f"CASE _index < home_listed WHEN true THEN {home} WHEN false THEN {away} END"

    return matches.selectExpr(
        f"* EXCEPT ({', '.join(['_index', *drop_cols, *GOAL_ARRAYS.values()])})",
        *[f"{array}[_index] AS {field}" for field, array in GOAL_ARRAYS.items()],
        case_by_side("'home'", "'away'") + " AS side",
        case_by_side("homeid", "awayid") + " AS team_id",
        case_by_side("_index + 1", "_index + 1 - home_listed") + " AS side_no",
    )


def fact_goals(matches: DataFrame) -> DataFrame:
    """Build the ``goals`` fact table from match records."""
    goals = number_goals(matches).withColumn("goal_id", goal_id())
    return goals.selectExpr(*STORED_TABLE_SCHEMAS["goals"].names)


def explode_goal_credits(goals: DataFrame, own_goals: bool = False) -> DataFrame:
    """Return one row per goal and credited ``player_id``; ``scored`` is false for an assist.

    Own goals do not reflect attacking skill, so they are excluded unless ``own_goals`` is set.
    """
    if not own_goals:
        goals = goals.filter(~is_own_goal())
    return (
        goals.selectExpr("*", "explode(array(true, false)) AS scored")
        .withColumn("player_id", F.expr("if(scored, player_id, assist_player_id)"))
        .filter(is_known_id("player_id"))
        .drop("assist_player_id")
    )


def aggregate_credits(player_credits: DataFrame, *keys: str) -> DataFrame:
    """Count ``goals``, ``assists`` and their sum, ``involvements``, grouped by ``keys``."""
    return (
        player_credits.groupBy(*keys)
        .agg(
            F.expr("count_if(scored) AS goals"),
            F.expr("count_if(NOT scored) AS assists"),
        )
        .withColumn("involvements", F.expr("goals + assists"))
    )
