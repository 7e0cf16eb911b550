"""Transform downloaded match documents into one record per match.

A *match record* has the columns of its document, with ``id`` renamed to ``match_id`` and the two
goal lists concatenated, home first, into one flat array per field. This lets Spark prune unused
fields from scans and shuffles, which it cannot do with arrays of structs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmouth.functions.goals import points_for_margin
from goalmouth.operators.joins import lookup_join
from goalmouth.operators.versions import first_per_key, latest_first_order

COMPLETE = "complete"

# Maps each goal field to its array column in a match record.
GOAL_ARRAYS = {
    "player_id": "goal_scorers",
    "assist_player_id": "goal_assisters",
    "time": "goal_clocks",
    "extra": "goal_markers",
}

_HOME_GOALS = "team_a_goal_details"
_AWAY_GOALS = "team_b_goal_details"


def build_match_versions(match_docs: DataFrame) -> DataFrame:
    """Build a match record for every document with a non-null ID.

    ``home_listed`` and ``away_listed`` count the goals in each list, treating null lists as empty.
    """

    def extract_field(goals_col: str, field: str) -> str:
        return f"coalesce({goals_col}.{field}, array())"

    return match_docs.filter("id IS NOT NULL").selectExpr(
        "id AS match_id",
        f"* EXCEPT (id, {_HOME_GOALS}, {_AWAY_GOALS})",
        f"size({extract_field(_HOME_GOALS, 'player_id')}) AS home_listed",
        f"size({extract_field(_AWAY_GOALS, 'player_id')}) AS away_listed",
        *[
            f"concat({extract_field(_HOME_GOALS, field)}, {extract_field(_AWAY_GOALS, field)}) AS {array}"
            for field, array in GOAL_ARRAYS.items()
        ],
    )


def get_current_matches(match_docs: DataFrame) -> DataFrame:
    """Return the latest version of each match. Apply before exploding to avoid duplicate goals."""
    return first_per_key(
        build_match_versions(match_docs), ["match_id"], latest_first_order(match_docs)
    )


def get_first_delivered_matches(match_docs: DataFrame) -> DataFrame:
    """Return each match's version from its earliest daily batch, for an immutable history."""
    order = ["batch_date", *latest_first_order(match_docs)]
    return first_per_key(build_match_versions(match_docs), ["match_id"], order)


def clear_lineage(matches: DataFrame, *columns: str) -> DataFrame:
    """Null out lineage columns that order rows within a load but aren't comparable across loads."""
    types = dict(matches.dtypes)
    return matches.withColumns(
        {name: F.lit(None).cast(types[name]) for name in columns}
    )


def filter_current_matches(match_docs: DataFrame, condition: Column) -> DataFrame:
    """Return the current matches that satisfy a selective predicate.

    Filtering after ``get_current_matches`` would shuffle the full history, and filtering before it
    would return superseded versions. Instead, the predicate is pushed down to the scan, and only
    the two ID columns of the history are read to exclude superseded candidates.
    """
    candidates = get_current_matches(match_docs.filter(condition))
    candidate_ids = match_docs.filter(condition).select("id").distinct()
    latest_ids = (
        lookup_join(
            match_docs.select("id", "record_id"), candidate_ids, ["id"], "left_semi"
        )
        .groupBy(F.col("id").alias("match_id"))
        .agg(F.max("record_id").alias("newest_id"))
    )
    return (
        candidates.join(latest_ids, "match_id")
        .filter("record_id >= newest_id")
        .drop("newest_id")
    )


def filter_completed(matches: DataFrame) -> DataFrame:
    """Filter to completed matches by status, since suspended matches also have a score."""
    return matches.filter(F.col("status") == COMPLETE)


def filter_played(matches: DataFrame) -> DataFrame:
    """Filter to completed matches with two distinct, non-null team IDs and a valid score."""
    is_valid = "homeid <> awayid AND homegoalcount >= 0 AND awaygoalcount >= 0"
    return filter_completed(matches).filter(is_valid)


def explode_team_results(matches: DataFrame) -> DataFrame:
    """Explode each match into one result row per team, preserving the match columns."""
    return (
        matches.selectExpr("*", "explode(array(true, false)) AS at_home")
        .selectExpr(
            "*",
            "if(at_home, homeid, awayid) AS team_id",
            "if(at_home, awayid, homeid) AS opponent_id",
            "if(at_home, homegoalcount, awaygoalcount) AS goals_for",
            "if(at_home, awaygoalcount, homegoalcount) AS goals_against",
        )
        .selectExpr(
            "*",
            "goals_for > goals_against AS won",
            "goals_for = goals_against AS drawn",
            "goals_for < goals_against AS lost",
        )
        .withColumn("points", points_for_margin(F.expr("goals_for - goals_against")))
    )


def by_side(home_col: str, away_col: str) -> Column:
    """Select the home or away column based on the side of an ``explode_team_results`` row."""
    return F.when(F.col("at_home"), F.col(home_col)).otherwise(F.col(away_col))
