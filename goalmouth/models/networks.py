"""Graph analysis of the player assist network and the team match network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.analytics.scorers import filter_assisted_goals
from goalmouth.functions.goals import UNKNOWN_ID
from goalmouth.operators.graphs import connected_components, page_rank
from goalmouth.sources.scratch import materialize
from goalmouth.star.matches import filter_played, explode_team_results

PAGE_RANK_ITERATIONS = 20
PAGE_RANK_DAMPING = 0.85


def rank_assist_network(
    goals: DataFrame, iterations: int = PAGE_RANK_ITERATIONS
) -> DataFrame:
    """Run PageRank on scorer-to-assister edges, favouring those who assist productive players."""
    edges = filter_assisted_goals(goals).selectExpr(
        "player_id AS source", "assist_player_id AS target"
    )
    return page_rank(
        edges, iterations, PAGE_RANK_DAMPING, spare_id=UNKNOWN_ID
    ).selectExpr("vertex AS player_id", "incoming AS assists", "score")


def find_comparable_team_pools(matches: DataFrame) -> DataFrame:
    """Group teams into pools, the connected components of the graph of played matches.

    Ratings are only comparable within a pool.
    """
    edges = materialize(
        explode_team_results(filter_played(matches))
        .selectExpr("team_id AS source", "opponent_id AS target")
        .distinct()
    )
    degrees = edges.groupBy(F.col("source").alias("vertex")).agg(
        F.count("*").alias("opponents")
    )
    return (
        connected_components(edges)
        .join(degrees, "vertex")
        .selectExpr(
            "vertex AS team_id",
            "component AS pool_id",
            "size AS pool_size",
            "opponents",
        )
    )
