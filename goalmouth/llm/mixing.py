"""Mix sources to target weights by sampling whole documents, solving each budget as a subset sum.

Each source is repeated for as many full epochs as its target allows. The remaining budget is
sampled proportionally, stratified by exact document size, to preserve the source's length
distribution. A bounded knapsack selects the last documents to match the budget as closely as
possible. Within each size, documents are selected by a seeded hash of their ids.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalmouth.llm.corpus import documents, replicate_documents, text_or_empty
from goalmouth.llm.prefix_sums import map_with_positions
from goalmouth.operators.joins import lookup_join
from goalmouth.sources.scratch import materialize

# Each (source, size) group is salted into this many buckets so it can be ranked in parallel.
_NUM_SALTS = 1024


def word_count(text_col: str = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text_or_empty(text_col), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "long"
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``.

    Sources are sorted in code-point order with nulls last.
    """
    sources = (
        documents(docs, F.col("source").cast("string")).select("source").distinct()
    )
    sorted_sources = sources.orderBy(F.asc_nulls_last("source")).withColumn(
        "one", F.lit(1)
    )
    indexed_sources = map_with_positions(
        sorted_sources, iter, "source string, one int", "one"
    )
    weight = F.lit([float(value) for value in cycle])[
        (F.col("position") % len(cycle)).cast("int")
    ]
    return indexed_sources.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    knapsack_budget: int = 1 << 17,
) -> DataFrame:
    """Return each row's ``doc_id`` and the number of ``copies`` to include in the mix.

    Each row also has its ``source``, its ``size`` (in words by default), and its source's
    ``source_size`` and ``target``. Targets sum to ``fraction`` of the total size and are
    proportional to ``weights``, a table of ``source`` and ``weight``. Each target is capped at
    ``max_epochs`` times its source's size; the excess is redistributed to other sources by weight.

    Null is treated as a regular source, and sources without a weight are not sampled. Empty or null
    texts have size 0 and are not sampled. Repeated rows count as separate documents. The result is
    deterministic for a given seed, regardless of partitioning.

    The last ``knapsack_budget`` of each source's budget, plus up to one document, is filled by
    dynamic programming. Memory use grows with this value.
    """
    size = (word_count() if size is None else size).cast("long")
    # Wrap the source in an array to make it a null-safe join key.
    source_key = F.array(F.col("source").cast("string")).alias("source")
    doc_sizes = materialize(
        documents(docs, source_key, F.zeroifnull(size).alias("size")).drop("text")
    )
    weights = weights.groupBy(source_key).agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _compute_targets(
        materialize(source_sizes.join(weights, "source", "left")), fraction, max_epochs
    )

    def fit_source_budget(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["count"].to_numpy()
        sample_counts = fit_budget(
            lengths, counts, histogram["budget"][0].as_py(), knapsack_budget, seed
        )
        return histogram.select(["source_no", "size"]).append_column(
            "picks", pa.array(sample_counts)
        )

    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    salted_docs = lookup_join(doc_sizes, targets, ["source"]).withColumn(
        "lane", F.pmod(doc_hash, F.lit(_NUM_SALTS))
    )
    bucket_counts = materialize(
        salted_docs.groupBy("source_no", "budget", "size", "lane").count()
    )
    sample_counts = (
        bucket_counts.filter("size > 0")
        .groupBy("source_no", "budget", "size")
        .agg(F.sum("count").alias("count"))
        .groupBy("source_no")
        .applyInArrow(fit_source_budget, "source_no long, size long, picks long")
    )
    running_count = F.sum("count").over(
        Window.partitionBy("source_no", "size").orderBy("lane")
    )
    quotas = bucket_counts.join(sample_counts, ["source_no", "size"]).select(
        "source_no",
        "size",
        "lane",
        (F.col("picks") - running_count + F.col("count")).alias("quota"),
    )
    bucket_keys = ["source_no", "size", "lane"]
    is_sampled = F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy(doc_hash, "doc_id")
    ) <= F.col("quota")
    copies = F.when(
        F.col("size") > 0, F.col("epochs") + is_sampled.cast("long")
    ).otherwise(0)
    return salted_docs.join(quotas, bucket_keys, "left").select(
        "doc_id",
        F.col("source")[0].alias("source"),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs`` according to a :func:`plan_mix` plan, keeping all columns."""
    return replicate_documents(
        docs, plan.groupBy("doc_id").agg(F.sum("copies").alias("copies"))
    )


def _compute_targets(sources: DataFrame, fraction: float, max_epochs: int) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remaining ``budget``.

    Uses water-filling: each target is the source's weight times a common scale factor, up to its
    cap. The scale factor increases until the uncapped sources cover the capped sources' shortfall.
    """
    weight = F.greatest(F.col("weight"), F.lit(0.0))
    cap = F.col("source_size") * max_epochs
    scale = 0.0
    while True:
        is_capped = weight * scale > cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (fraction * total_size - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            break
        scale = next_scale
    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    return materialize(
        sources.withColumn("source_no", F.monotonically_increasing_id())
        .withColumn("target", F.least(weight * scale, cap.cast("double")))
        .withColumn("epochs", epochs)
        .withColumn(
            "budget", F.expr("CAST(round(target - epochs * source_size) AS BIGINT)")
        )
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, knapsack_budget: int, seed: int
) -> np.ndarray:
    """Return the number of documents of each size to sample to reach ``budget``.

    ``sizes`` must be ascending, and ``counts`` holds the number available for each size.
    """
    rng = np.random.default_rng(seed)
    fraction = max(budget - knapsack_budget, 0) / max(int(sizes @ counts), 1)
    sample_counts, carry = np.zeros_like(counts), 0.0
    for i in reversed(range(len(sizes))):
        carry += fraction * sizes[i] * counts[i]
        sample_counts[i] = min(carry // sizes[i], counts[i])
        carry -= sample_counts[i] * sizes[i]
    return sample_counts + solve_bounded_knapsack(
        sizes, counts - sample_counts, budget - int(sizes @ sample_counts), rng
    )


def solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total size is closest to ``budget``, preferring the lower on a tie.

    Binary splitting groups the documents of each size into bundles of 1, 2, 4 and so on, which can
    form any count. Bundles are tried in random order, and the first to reach each sum is recorded
    for backtracking.
    """
    # Any sum above this limit is further from the budget than the empty selection.
    limit = 2 * max(budget, 0)
    bundles = []
    for i, available in enumerate(np.minimum(counts, limit // sizes).tolist()):
        for power in range(available.bit_length()):
            bundles.append((i, min(1 << power, available - (1 << power) + 1)))

    reachable = np.zeros(limit + 1, bool)
    backpointers = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    for bundle_idx in rng.permutation(len(bundles)):
        if reachable[limit // 2]:
            break
        i, count = bundles[bundle_idx]
        bundle_size = sizes[i] * count
        new_sums = bundle_size + np.flatnonzero(
            reachable[:-bundle_size] & ~reachable[bundle_size:]
        )
        reachable[new_sums], backpointers[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    sample_counts = np.zeros_like(counts)
    while total:
        i, count = bundles[backpointers[total]]
        sample_counts[i] += count
        total -= sizes[i] * count
    return sample_counts
