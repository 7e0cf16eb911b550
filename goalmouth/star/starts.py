"""The starts fact table: every starter in each match, including those without a goal or assist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmouth.functions.goals import OWN_GOAL_MARKER, is_known_id
from goalmouth.operators.versions import first_per_key, latest_first_order


def fact_starts(lineup_docs: DataFrame) -> DataFrame:
    """Return goal and assist counts per match, side and starter, from each match's latest document.

    Duplicate players in a lineup keep their first occurrence, and own goals are excluded. Both are
    handled with array functions, so selecting the latest document is the only shuffle.
    """

    def count_credits(id_field: str) -> Column:
        def is_credited(goal: Column) -> Column:
            return (goal[id_field] == F.col("player_id")) & ~goal["extra"].eqNullSafe(
                OWN_GOAL_MARKER
            )

        return F.zeroifnull(F.array_size(F.filter("scored", is_credited))).cast("long")

    team_lineups = first_per_key(
        lineup_docs, ["id"], latest_first_order(lineup_docs)
    ).selectExpr(
        "id AS match_id",
        "competition_id",
        "date_unix",
        """stack(2,
            'home', homeid, lineups.team_a, team_a_goal_details,
            'away', awayid, lineups.team_b, team_b_goal_details
        ) AS (side, team_id, starters, scored)""",
    )
    return (
        team_lineups.selectExpr("*", "posexplode(starters) AS (place, starter)")
        .select("*", "starter.*")
        .filter(is_known_id("player_id"))
        .filter("array_position(starters.player_id, player_id) = place + 1")
        .select(
            *(
                "match_id",
                "side",
                "player_id",
                "team_id",
                "competition_id",
                "date_unix",
            ),
            "shirt_number",
            count_credits("player_id").alias("goals"),
            count_credits("assist_player_id").alias("assists"),
        )
    )
