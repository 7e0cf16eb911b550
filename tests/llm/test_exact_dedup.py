"""Tests for exact deduplication, checked against the reference SQL."""

import pytest
from pyspark.sql import functions as F

from goalmouth.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from goalmouth.llm.queries import exact_copies
from tests.compare import assert_same_result, create_df, collect_sorted_rows
from tests.llm.corpora import (
    make_edge_case_rows_with_ids,
    run_duckdb_statement,
    make_documents_df,
)


def test_keeps_highest_id_and_treats_null_as_empty(spark):
    result = find_exact_duplicates(
        make_documents_df(spark, ["a", None, "a ", "", "a", "A"])
    )
    assert collect_sorted_rows(result.drop("digest")) == [
        (0, 4, 2, False),
        (1, 3, 2, False),
        (2, 2, 1, True),
        (3, 3, 2, True),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]


@pytest.mark.parametrize("salted_digests", [0, 1, 100])
def test_hash_collisions_do_not_merge_distinct_texts(spark, salted_digests):
    texts = ["hot" if n % 3 == 0 else str(n % 170) for n in range(900)]
    docs = make_documents_df(spark, texts).repartition(12)
    result = find_exact_duplicates(
        docs, F.length, salts=4, salted_digests=salted_digests
    )
    expected = run_duckdb_statement("exact_copies", documents=docs.toArrow())
    assert collect_sorted_rows(result.drop("digest")) == collect_sorted_rows(
        expected.drop_columns("text_sha256")
    )
    deduplicated = drop_exact_duplicates(
        docs, F.length, salts=4, salted_digests=salted_digests
    )
    assert collect_sorted_rows(deduplicated, "text", "doc_id") == sorted(
        {t: n for n, t in enumerate(texts)}.items()
    )


@pytest.mark.parametrize("corpus", ["odd_docs", "no_docs"])
def test_edge_case_and_empty_inputs_match_reference_sql(request, corpus):
    docs = request.getfixturevalue(corpus)
    expected = run_duckdb_statement("exact_copies", documents=docs.toArrow())
    assert collect_sorted_rows(find_exact_duplicates(docs)) == collect_sorted_rows(
        expected
    )


def test_dedup_keeps_one_row_per_text_and_preserves_schema(odd_docs):
    deduplicated = drop_exact_duplicates(odd_docs)
    max_id_by_text = {
        text or "": doc_id
        for doc_id, text, *_ in sorted(
            make_edge_case_rows_with_ids(), key=lambda r: r[0]
        )
    }
    assert deduplicated.dtypes == odd_docs.dtypes
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(
        max_id_by_text.values()
    )


def test_dedup_distinguishes_texts_with_same_id(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "x"),
        (1, "c", "x"),
        (2, "a", "y"),
        (3, "", "x"),
        (4, None, ""),
    ]
    docs = create_df(spark, "doc_id int, text string, rest string", rows)
    deduplicated = drop_exact_duplicates(
        docs.withColumn("a.b", F.create_map(F.lit("k"), "doc_id"))
    )
    assert deduplicated.orderBy("doc_id", "text").collect() == [
        (1, "b", "x", {"k": 1}),
        (1, "c", "x", {"k": 1}),
        (2, "a", "y", {"k": 2}),
        (4, None, "", {"k": 4}),
    ]


def test_tie_breaking_is_independent_of_input_order(spark):
    rows = [(1, "a", source) for source in "pqrs"]
    first, second = (
        collect_sorted_rows(
            drop_exact_duplicates(
                create_df(spark, "doc_id long, text string, source string", input_rows)
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first == second and len(first) == 1


def test_query_matches_reference_sql(spark, sample_dir, sample_docs):
    expected = run_duckdb_statement("exact_copies", documents=sample_docs.toArrow())
    assert_same_result(exact_copies(spark, sample_dir), expected)
