"""Approximate nearest neighbour search using shifted space-filling curves.

Spark range-partitions the vectors by their Hilbert key on each of several curves. Each query is
located in every sort order, and its candidates are the vectors within a window on either side.
Candidates are reranked by exact distance, and the per-curve results are merged.

The required window size depends on the data: a few positions for tight clusters, but much of the
table for uniformly distributed high-dimensional vectors. It is therefore calibrated on a sample.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goalmouth.llm.arrays import to_binary_array
from goalmouth.llm.corpus import bounded_sample
from goalmouth.llm.hilbert import ShiftedCurves
from goalmouth.llm.prefix_sums import Batches, map_with_positions
from goalmouth.operators.joins import lookup_join
from goalmouth.operators.versions import first_per_key
from goalmouth.sources.scratch import materialize
from goalmouth.sources.tables import create_empty_df

_PAIRS_SCHEMA = "query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_QUERIES_PER_TASK = 4096
_DISTANCE_BATCH_SIZE = 1 << 18
_MIN_BLOCK_SIZE = 1024
_MAX_VALUES_PER_BLOCK = 1 << 21


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    curves: int = 8,
    axes: int = 16,
    window: int | None = None,
    recall: float = 0.95,
    sample_size: int = 256,
    block_size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the approximate ``k`` nearest ``vec_id`` per ``query_id``, with ``rank`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``, and a query never matches its own id. The score
    is the exact Euclidean distance, and ties go to the smaller id. Rows are deduplicated by id,
    keeping the embedding that sorts first. Vectors are ignored if they are null or all zero,
    contain a null or non-finite value, or don't have the most common length.

    Every vector is indexed. The grids are scaled on a sample of ``sample_size`` vectors. Unless
    ``window`` is given, a brute-force search on ``sample_size`` queries is used solely to find the
    smallest window that meets the target ``recall``. Each task holds ``block_size`` consecutive
    vectors of a curve (default: :func:`choose_block_size`), which does not affect the result.
    """
    vectors, queries = _filter_valid_vectors(vectors), _filter_valid_vectors(queries)
    length_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    if most_common is None:
        return create_empty_df(vectors.sparkSession, StructType.fromDDL(_RESULT_SCHEMA))
    vectors, queries = (
        _deduplicate_by_id(df, most_common["length"]) for df in (vectors, queries)
    )

    sample = bounded_sample(vectors, "vec_id", sample_size, seed).toArrow()
    shifted_curves = ShiftedCurves.fit(
        _to_matrix(sample["embedding"]), curves, axes, seed
    )
    entries, probes = _compute_curve_positions(vectors, queries, shifted_curves)
    if window is None:
        ground_truth = find_exact_neighbours(
            vectors, bounded_sample(queries, "vec_id", sample_size, seed), k
        )
        window = _calibrate_window(recall, ground_truth, entries, probes)
    block_size = block_size or choose_block_size(window, most_common["length"])
    entries, probes = _assign_blocks(entries, probes, max(window, k + 1), block_size)

    def rerank(block: pa.Table, block_queries: pa.Table) -> pa.Table:
        return pa.table(_find_top_k(block, block_queries, k))

    # Spark can only cogroup DataFrames with shared lineage if their columns are re-aliased.
    vector_groups, query_groups = (
        df.toDF(*df.columns).groupBy("curve", "block", "lane")
        for df in (entries.join(vectors, "vec_id"), probes.join(queries, "vec_id"))
    )
    return _merge_top_k(
        vector_groups.cogroup(query_groups).applyInArrow(rerank, _PAIRS_SCHEMA), k
    )


def choose_block_size(window: int, dimensions: int) -> int:
    """Return a quarter of the window, capped to fit in a task but at least ``_MIN_BLOCK_SIZE``.

    A query is replicated to every block it overlaps. With a fixed block size, the number of copies
    would grow with the number of queries times the size of the table.
    """
    return max(min(window // 4, _MAX_VALUES_PER_BLOCK // dimensions), _MIN_BLOCK_SIZE)


def find_exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the exact ``k`` nearest neighbours of a small query set, which is sent to every task."""
    query_table = queries.select("vec_id", "embedding").toArrow()

    def search(batches: Batches) -> Batches:
        return (_find_top_k(pa.table(batch), query_table, k) for batch in batches)

    return _merge_top_k(
        vectors.select("vec_id", "embedding").mapInArrow(search, _PAIRS_SCHEMA), k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_float32 = dict(df.dtypes)["embedding"] == "array<float>"
    embedding = F.col("embedding").cast(
        "array<float>" if is_float32 else "array<double>"
    )
    return df.select(F.col("vec_id").cast("long"), embedding).filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
        & F.exists("embedding", lambda x: x != 0)
    )


def _deduplicate_by_id(df: DataFrame, dimensions: int) -> DataFrame:
    df = df.filter(F.size("embedding") == dimensions)
    return materialize(first_per_key(df, ["vec_id"], ["embedding"]))


def _compute_curve_positions(
    vectors: DataFrame, queries: DataFrame, shifted_curves: ShiftedCurves
) -> tuple[DataFrame, DataFrame]:
    """Compute the ``position`` of every vector and every query on each ``curve``.

    Only ids and keys are sorted. A query takes the position of the first vector at or after its
    key, so among many equal vectors its window starts with the smallest ids.
    """

    @F.arrow_udf("array<binary>")
    def compute_hilbert_keys(embeddings: pa.Array) -> pa.Array:
        keys = shifted_curves.keys(_to_matrix(embeddings))
        num_rows, num_curves, key_width = keys.shape
        values = to_binary_array(
            keys.ravel(), np.arange(num_rows * num_curves + 1) * key_width
        )
        return pa.ListArray.from_arrays(np.arange(num_rows + 1) * num_curves, values)

    combined = vectors.withColumn("indexed", F.lit(1)).union(
        queries.withColumn("indexed", F.lit(0))
    )
    ordered = (
        combined.withColumn("keys", compute_hilbert_keys("embedding"))
        .selectExpr("posexplode(keys) AS (curve, key)", "indexed", "vec_id")
        .orderBy("curve", "key", "indexed", "vec_id")
        .drop("key")
    )
    positions = map_with_positions(
        ordered, iter, "curve int, indexed int, vec_id long", "indexed"
    )
    return positions.filter("indexed = 1").drop("indexed"), positions.filter(
        "indexed = 0"
    ).drop("indexed")


def _calibrate_window(
    recall: float, ground_truth: DataFrame, entries: DataFrame, probes: DataFrame
) -> int:
    """Return the smallest window that meets the target ``recall``, counting hits on any curve."""
    query_positions = probes.selectExpr(
        "vec_id AS query_id", "curve", "position AS origin"
    )
    gaps = (
        ground_truth.join(query_positions, "query_id")
        .join(entries, ["vec_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(F.min(F.abs(F.col("position") - F.col("origin"))).alias("gap"))
    )
    sorted_gaps = sorted(row.gap for row in gaps.collect())
    return (
        sorted_gaps[max(math.ceil(recall * len(sorted_gaps)), 1) - 1]
        if sorted_gaps
        else 0
    )


def _assign_blocks(
    entries: DataFrame, probes: DataFrame, window: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each entry to a ``block``, and each probe to every block its window overlaps.

    To limit skew, a hot block is replicated and its queries are salted with the ``lane`` column.
    """
    block_expr = f"explode(sequence(first DIV {block_size:d}, last DIV {block_size:d}))"
    probes = probes.selectExpr(
        "curve",
        "vec_id",
        f"greatest(position - {window:d}, 0) AS first",
        f"position + {window:d} AS last",
    ).withColumn("block", F.expr(block_expr))
    keys = ["curve", "block"]
    num_salts = F.ceil(F.count("*") / _QUERIES_PER_TASK).alias("lanes")
    salt_counts = materialize(probes.groupBy(keys).agg(num_salts))
    entries = entries.withColumn("block", F.expr(f"position DIV {block_size:d}")).join(
        salt_counts, keys
    )
    return (
        entries.withColumn("lane", F.expr("explode(sequence(0L, lanes - 1))")),
        lookup_join(probes, salt_counts, keys).withColumn(
            "lane", F.pmod(F.xxhash64("vec_id"), "lanes")
        ),
    )


def _find_top_k(candidates: pa.Table, queries: pa.Table, k: int) -> pa.RecordBatch:
    """Return each query's ``k`` nearest candidates, within positions ``first`` to ``last`` if given.

    A matrix product shortlists the candidates, with a tolerance for rounding error. Exact distances
    are then computed from the vector differences for the shortlist only.
    """
    ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    vectors = _to_matrix(candidates["embedding"])
    sq_norms = (vectors * vectors).sum(axis=1)
    batch_size = _DISTANCE_BATCH_SIZE // max(len(ids), 1) + 1
    for start in range(0, len(queries) if len(ids) else 0, batch_size):
        batch = queries.slice(start, batch_size)
        query_vectors = _to_matrix(batch["embedding"])
        is_eligible = ids != batch["vec_id"].to_numpy()[:, None]
        if "first" in batch.column_names:
            position = candidates["position"].to_numpy()
            is_eligible &= position >= batch["first"].to_numpy()[:, None]
            is_eligible &= position <= batch["last"].to_numpy()[:, None]
        sq_norm_sums = (query_vectors * query_vectors).sum(axis=1)[:, None] + sq_norms
        approx_sq_dist = np.where(
            is_eligible, sq_norm_sums - 2 * query_vectors @ vectors.T, np.inf
        )
        tolerance = 1e-12 * sq_norm_sums
        kth = min(k, len(ids)) - 1
        cutoff = np.partition(approx_sq_dist + tolerance, kth, axis=1)[:, [kth]]
        for row, shortlist in enumerate(
            is_eligible & (approx_sq_dist - tolerance <= cutoff)
        ):
            distances = np.sqrt(
                np.square(vectors[shortlist] - query_vectors[row]).sum(axis=1)
            )
            top_k = np.lexsort((ids[shortlist], distances))[:k]
            query_id_column = np.full(len(top_k), query_ids[start + row])
            results.append((query_id_column, ids[shortlist][top_k], distances[top_k]))
    columns = [np.concatenate(column) for column in zip(*results, strict=True)]
    return pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _merge_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Merge candidate lists into the top ``k`` per query, dropping duplicate pairs."""
    rank = F.expr("dense_rank() OVER (PARTITION BY query_id ORDER BY score, vec_id)")
    top_k = pairs.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_k.select("query_id", "rank", "vec_id", "score").distinct()


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    return values.reshape(len(embeddings), len(values) // max(len(embeddings), 1))
