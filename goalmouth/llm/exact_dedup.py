"""Exact deduplication that avoids data skew when one text makes up much of the corpus.

Duplicates are aggregated in three stages: per batch, per digest and salt, and across salts. Digests
are only used to distribute rows; every stage compares the full text.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goalmouth.llm.arrays import slice_by_bytes
from goalmouth.llm.corpus import documents
from goalmouth.llm.prefix_sums import Batches
from goalmouth.operators.joins import lookup_join
from goalmouth.operators.versions import first_per_key
from goalmouth.sources.scratch import materialize

NUM_SALTS = 256
MAX_SALTED_DIGESTS = 10_000

DigestFn = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    digest_fn: DigestFn = sha256,
    salts: int = NUM_SALTS,
    salted_digests: int = MAX_SALTED_DIGESTS,
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``keep_id``, ``group_size`` and ``digest`` of its text.

    The largest id in each duplicate group is flagged as ``kept``. Null and empty texts are treated
    as equal. Repeated rows count towards the group size and each gets the same result.

    Only the ``salted_digests`` most frequent digests are broadcast, and each is spread over
    ``salts`` tasks. Any other digest covers less than ``1 / salted_digests`` of the rows and is not
    salted. It needs no aggregation across salts, so nearly all text is shuffled only once.
    """
    docs = documents(docs)
    frequent_digests = _find_frequent_digests(docs, digest_fn, salted_digests)
    batch_groups = docs.mapInArrow(
        _combine_in_batch, "text string, members array<long>"
    )
    batch_groups = _with_digest_and_salt(
        batch_groups, digest_fn, frequent_digests, salts
    ).withColumn("local_id", F.array_max("members"))
    # The final stage needs each group's text only once, and only if other salts may have it too.
    salt_window = Window.partitionBy("digest", "salt", "text").orderBy(
        F.desc("local_id")
    )
    unbounded_window = salt_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_candidate = F.col("salt").isNotNull() & (F.row_number().over(salt_window) == 1)
    salted_groups = materialize(
        batch_groups.select(
            "digest",
            "salt",
            "members",
            F.max("local_id").over(unbounded_window).alias("share_id"),
            F.sum(F.size("members")).over(unbounded_window).alias("share_size"),
            F.when(is_candidate, F.col("text")).alias("winner"),
        )
    )

    join_keys = ["digest", "salt", "share_id"]
    text_window = Window.partitionBy("digest", "winner")
    merged_groups = salted_groups.filter(F.col("winner").isNotNull()).select(
        *join_keys,
        F.max("share_id").over(text_window).alias("keep_id"),
        F.sum("share_size").over(text_window).alias("group_size"),
    )
    return (
        lookup_join(salted_groups.drop("winner"), merged_groups, join_keys)
        .select(
            F.explode("members").alias("doc_id"),
            F.coalesce("keep_id", "share_id").alias("keep_id"),
            F.coalesce("group_size", "share_size").alias("group_size"),
            "digest",
        )
        .selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    digest_fn: DigestFn = F.xxhash64,
    salts: int = NUM_SALTS,
    salted_digests: int = MAX_SALTED_DIGESTS,
) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping all columns of the row with the largest id.

    Null and empty texts are treated as equal, and the retained row is returned unchanged. Distinct
    texts that share an id are all kept. Ties on id and text are broken by a hash of the other
    columns.

    Full rows go through the three stages of :func:`find_exact_duplicates`, with the first applied
    per partition. This avoids a join back to ``docs``, which would shuffle every text again.
    """
    # The text has its own column, so the payload struct stores only a non-null flag for it.
    payload = F.struct("*").withField("text", F.col("text").isNotNull()).alias("rest")
    df = documents(docs, payload)
    df = _with_digest_and_salt(
        df, digest_fn, _find_frequent_digests(df, digest_fn, salted_digests), salts
    )
    order_by = ["doc_id DESC", "xxhash64(CAST(rest AS STRING))"]
    deduped_per_salt = first_per_key(
        df.filter("salt IS NOT NULL"), ["digest", "salt", "text"], order_by
    )
    deduped = first_per_key(
        df.filter("salt IS NULL").unionByName(deduped_per_salt),
        ["digest", "text"],
        order_by,
    )
    restored_row = F.col("rest").withField(
        "text", F.when(F.col("rest.text"), F.col("text"))
    )
    return deduped.select(restored_row.alias("document")).select("document.*")


def _find_frequent_digests(
    docs: DataFrame, digest_fn: DigestFn, max_digests: int
) -> DataFrame:
    duplicate_counts = (
        docs.groupBy(digest_fn(F.col("text")).alias("digest"))
        .count()
        .filter("count > 1")
    )
    return materialize(
        duplicate_counts.orderBy(F.desc("count"), "digest").limit(max_digests)
    )


def _with_digest_and_salt(
    df: DataFrame, digest_fn: DigestFn, frequent_digests: DataFrame, salts: int
) -> DataFrame:
    """Add each text's ``digest``, and a ``salt`` that is null unless the digest is frequent."""
    return (
        df.withColumn("digest", digest_fn(F.col("text")))
        .join(F.broadcast(frequent_digests), "digest", "left")
        # A retried task may have different batch boundaries but must give each row the same salt.
        .withColumn("salt", F.when(F.col("count") > 1, F.spark_partition_id() % salts))
        .drop("count")
    )


def _combine_in_batch(batches: Batches) -> Batches:
    for batch in batches:
        for chunk in slice_by_bytes(batch):
            groups = pa.table(chunk).group_by("text", use_threads=False)
            ids_by_text = groups.aggregate([("doc_id", "list")]).select(
                ["text", "doc_id_list"]
            )
            yield from ids_by_text.rename_columns(["text", "members"]).to_batches()
