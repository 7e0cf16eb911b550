"""Tests for shared operator behaviour: sampling, prefix sums, invalid UTF-8 and scalable plans."""

import re

import pytest
from pyspark.sql import functions as F

from goalmouth.llm import queries
from goalmouth.llm.corpus import bounded_sample, replicate_documents
from goalmouth.llm.prefix_sums import map_with_positions
from tests.compare import create_df, collect_sorted_rows
from tests.llm.corpora import DOCUMENTS_SCHEMA

DOCUMENT_QUERIES = [
    queries.language_id,
    queries.personal_data,
    queries.repeated_passages,
    queries.packed_pieces,
    queries.source_mix,
    queries.near_copies,
    queries.exact_copies,
    queries.quality_scores,
]


def test_bounded_sample_selects_rows_with_lowest_hashes(spark):
    df = spark.range(50_000, numPartitions=7)
    expected = df.orderBy(F.xxhash64(F.lit(3), "id")).limit(40)
    assert collect_sorted_rows(
        bounded_sample(df, "id", 40, seed=3)
    ) == collect_sorted_rows(expected)
    assert bounded_sample(spark.range(5), "id", 40).count() == 5


def test_prefix_sums_continue_across_batches_and_empty_partitions(spark):
    df = spark.range(60_000, numPartitions=4).filter("id NOT BETWEEN 15000 AND 29999")
    actual = collect_sorted_rows(map_with_positions(df, iter, "id long", "id"))
    assert actual[0] == (0, 0)
    assert all(
        curr[1] == prev[1] + prev[0]
        for prev, curr in zip(actual, actual[1:], strict=False)
    )


def test_replicate_documents_supports_any_column_type(spark):
    docs = create_df(
        spark, "doc_id int, text string", [(1, "b"), (1, "a"), (2, None), (3, "c")]
    )
    copy_counts = create_df(spark, "doc_id long, copies long", [(1, 2), (2, 1), (3, 0)])
    replicated = replicate_documents(
        docs.withColumn("a.b", F.create_map(F.lit("k"), "doc_id")), copy_counts
    )
    assert replicated.orderBy("doc_id").collect() == [
        *[(1, "a", {"k": 1})] * 2,
        (2, None, {"k": 2}),
    ]


@pytest.fixture(scope="module")
def undecodable_dir(spark, tmp_path_factory) -> str:
    """Path to a synthetic corpus whose texts intentionally contain invalid UTF-8."""
    folder = tmp_path_factory.mktemp("undecodable")
    rows = [(n, "6f6e20" * 30 + f"c3ff3{n}", "aa", "s", 93) for n in range(4)]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumn(
        "text", F.unhex("text").cast("string")
    )
    docs.write.parquet(str(folder / "documents.parquet"))
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


@pytest.mark.parametrize("query", DOCUMENT_QUERIES)
def test_query_handles_invalid_utf8_and_avoids_cross_joins(
    spark, undecodable_dir, query
):
    result = query(spark, undecodable_dir)
    assert sorted(row.doc_id for row in result.collect()) == [0, 1, 2, 3]
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)
