"""Tests for factorisation machine correctness and classifier accuracy on held-out labels."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from goalmouth.llm.corpus import is_held_out
from goalmouth.llm.factorisation_machine import FactorisationMachine, SparseRows
from goalmouth.llm.quality import (
    extract_document_features,
    fit_quality_model,
    score_quality,
)
from goalmouth.llm.queries import quality_scores
from tests.compare import create_df, collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows_with_ids

LABELS_SCHEMA = "doc_id long, quality int"
RNG = np.random.default_rng(0)
PARAMETERS = RNG.normal(0, 0.5, (4, 9))
ROWS = SparseRows(np.array([4, 0, 3]), np.array([0, 2, 5, 8, 2, 3, 7]), RNG.random(7))


def test_linear_time_score_matches_pairwise_sum():
    expected = []
    for i in range(3):
        row = ROWS.take(np.array([i]))
        terms = (PARAMETERS[:, row.features] * row.values).T
        score = terms[:, 0].sum() + sum(
            a[1:] @ b[1:] for a, b in combinations(terms, 2)
        )
        expected.append(1 / (1 + np.exp(-score)))
    assert FactorisationMachine(PARAMETERS).probabilities(ROWS) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    labels = np.array([1.0, 0.0, 0.0])

    def compute_loss(parameters: np.ndarray) -> float:
        probabilities = FactorisationMachine(parameters).probabilities(ROWS)
        return -np.log(abs(1 - labels - probabilities)).mean()

    active_features, gradient = FactorisationMachine(PARAMETERS).gradient(ROWS, labels)
    for (factor, i), derivative in np.ndenumerate(gradient):
        perturbed = PARAMETERS.copy()
        perturbed[factor, active_features[i]] += 1e-6
        assert (
            compute_loss(perturbed) - compute_loss(PARAMETERS)
        ) / 1e-6 == pytest.approx(derivative, abs=1e-5)


def test_hashed_features_are_deduplicated_for_large_vocabulary():
    text = " ".join(f"w{n}" for n in range(50_000))
    rows = extract_document_features(
        pa.record_batch({"text": [text], "metadata": [["a b"]]}), buckets=256
    )
    assert len(rows.features) - 1 == len(set(rows.features)) < 300


def test_model_learns_word_metadata_interaction(spark):
    # The labels are not linearly separable, so fitting them requires an interaction term.
    rows = [(n, ("red", "tan")[n % 2], ("p", "q")[n // 2 % 2]) for n in range(200)]
    labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(200)]
    docs = create_df(spark, "doc_id long, text string, site string", rows)
    model = fit_quality_model(docs, create_df(spark, LABELS_SCHEMA, labels), ["site"])
    assert [
        (doc_id, round(score))
        for doc_id, score in collect_sorted_rows(score_quality(docs, model))
    ] == labels


def test_edge_case_scores_are_independent_of_partitioning(spark, odd_docs):
    rows = [(n, 1) for n in range(60)] + [
        (n, 0) for n in (100, 101, 102, 103, 108, 108, 999)
    ]
    labels = create_df(spark, LABELS_SCHEMA, [*rows, (104, None), (None, 1), (105, 7)])

    def fit_and_score(docs):
        return collect_sorted_rows(
            score_quality(docs, fit_quality_model(docs, labels, ["n_chars", "lang"]))
        )

    scores = fit_and_score(odd_docs)
    assert [doc_id for doc_id, _ in scores] == sorted(
        row[0] for row in make_edge_case_rows_with_ids()
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[109] < 0.5 < dict(scores)[104]
    assert dict(fit_and_score(odd_docs.repartition(5))) == pytest.approx(
        dict(scores), abs=1e-4
    )


def test_scores_default_to_one_half_without_labels(spark, odd_docs, no_docs):
    model = fit_quality_model(no_docs, create_df(spark, LABELS_SCHEMA, []))
    assert collect_sorted_rows(score_quality(no_docs, model)) == []
    assert set(collect_sorted_rows(score_quality(odd_docs, model), "score")) == {(0.5,)}


def test_query_is_accurate_without_held_out_label_leakage(
    spark, sample_dir, sample_docs, tmp_path
):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    sample_docs.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = (
        quality_scores(spark, str(tmp_path)).filter("held_out").join(labels, "doc_id")
    )
    recalls = (
        predictions.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert len(recalls) == 2 and all(recall > 0.85 for _, recall in recalls)
