"""Graph algorithms built from joins and aggregations on a ``source``/``target`` edge table.

Messages are combined before each shuffle and skewed joins can be split, so a high-degree vertex
does not become a bottleneck. Lineage is truncated by writing to the shared scratch folder.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmouth.operators.joins import lookup_join
from goalmouth.session import bind_to_session, clone_session
from goalmouth.sources.scratch import materialize, materialize_and_measure

# Materialize iterative results after this many joins, before the query plan gets slow to optimise.
JOINS_PER_JOB = 10

EDGES_PER_PARTITION = 50_000

ITERATION_SETTINGS = {
    "spark.sql.constraintPropagation.enabled": "false",
    # Every iteration generates the same code. With identical class names it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
}


@contextmanager
def joining_to_edges(
    edges: DataFrame, edges_per_lane: int = EDGES_PER_PARTITION
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache materialized edges and yield a function that joins them to a DataFrame on ``source``.

    The cached edges stay partitioned and sorted, so each iteration shuffles only vertex values.
    High-degree vertices (hubs) are salted: their edges are distributed over several salt buckets
    (``lane``), and the vertex row is replicated to each. If an executor is lost, its cached
    partitions are recomputed from the table.
    """
    spark = edges.sparkSession
    degrees = edges.groupBy("source").count()
    num_edges, max_degree = (
        n or 0 for n in degrees.agg(F.sum("count"), F.max("count")).first()
    )
    keys, hubs = ["source"], None
    if max_degree > edges_per_lane:
        buckets = degrees.select(
            "source", F.ceil(F.col("count") / edges_per_lane).alias("lanes")
        )
        keys, hubs = ["source", "lane"], materialize(buckets.filter("lanes > 1"))

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        if hubs is None:
            return df
        df = lookup_join(df, hubs, ["source"]).fillna({"lanes": 1})
        return df.selectExpr("* EXCEPT (lanes)", f"{salt_expr} AS lane")

    def join_edges(df: DataFrame) -> DataFrame:
        return cached.hint("merge").join(
            add_salt(df, "explode(sequence(0, lanes - 1))"), keys
        )

    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions = min(shuffle_partitions, num_edges // edges_per_lane + 2)
    # Partitions are sized and hubs are salted up front, so adaptive query execution adds nothing.
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    iteration_session = clone_session(spark, ITERATION_SETTINGS | conf)
    salted = bind_to_session(
        add_salt(edges, "pmod(hash(target), lanes)"), iteration_session
    )
    cached = salted.repartition(partitions, *keys).sortWithinPartitions(*keys).persist()
    try:
        # The planner only uses a cache's partitioning and sort order once it has been populated.
        cached.count()
        yield join_edges
    finally:
        cached.unpersist()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``component`` (smallest vertex id) and component ``size``.

    Every edge must be given in both directions. Uses randomised contraction (Bögeholz, Brand and
    Todor, 2020): vertices that pick the same representative are merged, shrinking the graph by a
    constant factor, so even a long path needs only a logarithmic number of rounds.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = materialize(_pick_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        for key in ("source", "target"):
            edges = lookup_join(
                edges, mapping.withColumnRenamed("vertex", key), [key], "inner"
            )
            edges = edges.drop(key).withColumnRenamed("leader", key)
        edges = materialize(
            edges.filter("source <> target").select("source", "target").distinct()
        )

    labels = mappings.pop()
    for previous_mapping in reversed(mappings):
        final_labels = labels.selectExpr("vertex AS leader", "leader AS final")
        labels = lookup_join(previous_mapping, final_labels, ["leader"]).selectExpr(
            "vertex", "coalesce(final, leader) AS leader"
        )
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        F.min("vertex").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(labels, components, ["leader"], "inner").drop("leader")


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the vertex with the lowest hash among itself and its neighbours."""
    source_hash, target_hash = (
        F.xxhash64(F.lit(seed), key) for key in ("source", "target")
    )
    leader = F.when(source_hash < F.min(target_hash), F.col("source")).otherwise(
        F.min_by("target", target_hash)
    )
    return (
        edges.groupBy("source")
        .agg(leader.alias("leader"))
        .withColumnRenamed("source", "vertex")
    )


def page_rank(
    links: DataFrame, iterations: int, damping: float, spare_id: int = -1
) -> DataFrame:
    """Return each ``vertex`` with its in-degree (``incoming``) and PageRank ``score``.

    Duplicate links all count. A dangling vertex (one with no outgoing links) distributes its score
    evenly over all vertices.

    The score that all vertices receive equally is held by a virtual vertex with id ``spare_id``,
    which must not collide with a real id. It has an edge to every vertex, and each edge into a
    dangling vertex has a corresponding edge into it. Each iteration is therefore one join and one
    sum, with no global aggregation to wait for.
    """
    counts = materialize(links.groupBy("source", "target").count())
    vertices, stats = materialize_and_measure(
        counts.selectExpr(
            "stack(2, source, count, 0L, target, 0L, count) AS (vertex, sent, got)"
        )
        .groupBy("vertex")
        .agg(F.sum("sent").alias("outgoing"), F.sum("got").alias("incoming")),
        F.expr("greatest(count(*), 1) AS n"),
        F.expr("count_if(outgoing = 0) AS dead_ends"),
    )
    n = stats["n"]
    virtual_id = F.lit(spare_id).cast("long")
    edges = materialize(
        _build_transition_edges(counts, vertices, virtual_id, damping, n)
    )

    teleport = (1 - damping) / n
    virtual_score = F.lit(teleport + damping * stats["dead_ends"] / n / n)
    scores = vertices.select("vertex", F.lit(1 / n)).union(
        _create_single_row_df(links, virtual_id, virtual_score)
    )
    scores = scores.toDF("source", "score")
    teleport_term = F.when(F.col("target") == virtual_id, teleport).otherwise(0.0)
    new_score = F.expr("sum(share * score)") + teleport_term
    with joining_to_edges(edges) as join_edges:
        for remaining in reversed(range(iterations)):
            scores = (
                join_edges(scores)
                .groupBy("target")
                .agg(new_score)
                .toDF("source", "score")
            )
            if remaining % JOINS_PER_JOB == 0:
                scores = materialize(scores)
    return vertices.drop("outgoing").join(scores.toDF("vertex", "score"), "vertex")


def _build_transition_edges(
    edge_counts: DataFrame,
    vertices: DataFrame,
    virtual_id: Column,
    damping: float,
    n: int,
) -> DataFrame:
    """Compute each edge's transition weight (``share``), including the virtual vertex's edges."""
    out_degrees = vertices.selectExpr("vertex AS source", "outgoing")
    dangling_vertices = vertices.filter("outgoing = 0").selectExpr("vertex AS target")
    direct_edges = (
        lookup_join(edge_counts, out_degrees, ["source"], "inner")
        .select(
            "source", "target", (damping * F.expr("count / outgoing")).alias("share")
        )
        .union(vertices.select(virtual_id, "vertex", F.lit(1.0)))
    )
    edges_to_virtual = (
        lookup_join(direct_edges, dangling_vertices, ["target"], "left_semi")
        .select("source", "share")
        # This zero-weight self-loop retains the virtual vertex when there are no dangling vertices.
        .union(_create_single_row_df(direct_edges, virtual_id, F.lit(0.0)))
        .groupBy("source")
        .agg(virtual_id.alias("target"), (F.sum("share") * damping / n).alias("share"))
    )
    return direct_edges.unionByName(edges_to_virtual)


def _create_single_row_df(df: DataFrame, *values: Column) -> DataFrame:
    return df.sparkSession.range(1, numPartitions=1).select(*values)
