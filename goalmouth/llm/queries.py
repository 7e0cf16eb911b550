"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<name>.parquet``. The results are audit tables that identify texts, spans and token ids by digest.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalmouth.llm.corpus import is_held_out
from goalmouth.llm.exact_dedup import find_exact_duplicates
from goalmouth.llm.language import fit_language_model, identify_languages
from goalmouth.llm.mixing import assign_cyclic_weights, plan_mix
from goalmouth.llm.packing import pack_documents, with_checksums
from goalmouth.llm.pii import find_pii, fit_tagger
from goalmouth.llm.pii_examples import generate_synthetic_examples
from goalmouth.llm.pii_patterns import PII_KINDS
from goalmouth.llm.quality import fit_quality_model, score_quality
from goalmouth.llm.simhash import find_near_duplicates
from goalmouth.llm.substring_dedup import remove_duplicate_substrings
from goalmouth.llm.vector_search import find_nearest_neighbours
from goalmouth.llm.warc import read_archives, resolve_revisits, write_archives
from goalmouth.sources.scratch import create_scratch_folder


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out documents."""
    docs = _read(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's PII regex matches, plus all detected spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    docs = _read(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return find_pii(docs, fit_tagger(generate_synthetic_examples(docs))).select(
        "doc_id",
        *[count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; report removed and retained content."""
    return remove_duplicate_substrings(_read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each piece."""
    return with_checksums(pack_documents(_read(spark, data_dir, "documents"))).drop(
        "ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document in a corpus-sized mix with source weights 1, 2 and 3."""
    docs = _read(spark, data_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group, at a Hamming distance of up to 4."""
    groups = find_near_duplicates(_read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    groups = find_exact_duplicates(_read(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def similar_embeddings(
    spark: SparkSession, data_dir: str, query_stride: int = 100
) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of ``query_stride``."""
    vectors = _read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_stride == 0)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained without the held-out labels."""
    docs = _read(spark, data_dir, "documents")
    labels = _read(spark, data_dir, "labels")
    model = fit_quality_model(docs, labels.filter(~is_held_out()), metadata=["n_chars"])
    return score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return one row per record."""
    files = write_archives(
        _read(spark, data_dir, "pages"), create_scratch_folder(spark, "archives")
    )
    return resolve_revisits(read_archives(files)).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("headers")["warc-type"].alias("record_type"),
        F.col("original")["page-id"].cast("long").alias("refers_to"),
    )


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
