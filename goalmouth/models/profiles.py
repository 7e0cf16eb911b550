"""Compare regular players by their profile: goals and assists per 90 minutes."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.operators.neighbours import nearest_neighbours
from goalmouth.session import run_concurrently
from goalmouth.sources.scratch import materialize

NUM_SIMILAR_PLAYERS = 5
NUM_PLAYER_CLUSTERS = 6

# k-means can converge to a poor local optimum, so keep the best of several initialisations.
KMEANS_STARTS = 4

_RATE_COLUMNS = ("goals_per_90", "assists_per_90")


def find_similar_players(players: DataFrame, k: int = NUM_SIMILAR_PLAYERS) -> DataFrame:
    """Find each player's ``k`` nearest neighbours by profile, as potential replacements."""
    points = players.select("player_id", *_RATE_COLUMNS).toDF("id", "x", "y")
    return nearest_neighbours(points, k).toDF(
        "player_id", "place", "similar_id", "distance"
    )


def cluster_players(
    players: DataFrame, num_clusters: int = NUM_PLAYER_CLUSTERS
) -> DataFrame:
    """Cluster player profiles with k-means. ``cluster`` 0 has the lowest goal involvement rate.

    Each distinct profile is one point, weighted by the number of players who share it.
    """
    profiles = materialize(players.select("player_id", *_RATE_COLUMNS))
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    points = materialize(
        profiles.groupBy(*_RATE_COLUMNS).agg(F.count("*").alias("players"))
    )
    features = points.withColumn("features", array_to_vector(F.array(*_RATE_COLUMNS)))
    # The default solver fails if there are fewer distinct profiles than clusters.
    kmeans = partial(KMeans, k=num_clusters, weightCol="players", solver="row")
    estimators = [kmeans(seed=seed) for seed in range(KMEANS_STARTS)]
    models = run_concurrently(
        profiles.sparkSession, [partial(e.fit, features) for e in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    squared_distances = F.array(
        *[
            sum(
                (F.col(rate) - float(mean)) ** 2
                for rate, mean in zip(_RATE_COLUMNS, centroid, strict=True)
            )
            for centroid in sorted(best_model.clusterCenters(), key=sum)
        ]
    )
    nearest_cluster = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    return profiles.withColumn("cluster", nearest_cluster.cast("int"))
