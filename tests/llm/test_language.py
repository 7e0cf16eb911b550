"""Tests for language identification: hand-computed n-gram backoff cases and held-out accuracy."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from goalmouth.llm.corpus import is_held_out
from goalmouth.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from goalmouth.llm.queries import language_id
from tests.compare import create_df, collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows_with_ids

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def predicted(model, *texts: str) -> list[tuple]:
    return [tuple(row.values()) for row in model.predict(pa.array(texts)).to_pylist()]


@pytest.fixture(scope="module")
def tiny_model(spark):
    rows = [(1, "ab ab ab, kolo!", "x"), (2, "AB müx müx müx", "y"), (3, "zzz", None)]
    return fit_language_model(create_df(spark, LABELLED_SCHEMA, rows))


def test_known_word_is_scored_by_frequency_only(tiny_model):
    assert predicted(tiny_model, "Ab", "ab-ab", "kolo") == [
        ("x", pytest.approx(3 / 4)),
        ("x", pytest.approx(9 / 10)),
        ("x", pytest.approx(10 / 11)),
    ]


def test_unseen_word_backs_off_to_longest_known_ngrams(tiny_model):
    # Most letters of the first word belong to y, but its only known 5-gram classifies it as x.
    predictions = predicted(tiny_model, "kolomümümüx", "qüq")
    assert [language for language, _ in predictions] == ["x", "y"]


def test_words_in_unknown_script_lower_score(tiny_model):
    assert predicted(tiny_model, "中文", "zzz", "ab 中文") == [
        ("x", 0),
        ("x", 0),
        ("x", pytest.approx(3 / 8)),
    ]


def test_texts_without_letters_are_undetermined(tiny_model):
    assert predicted(tiny_model, "", " ", "12 ² _ ́") == [("und", 0)] * 3


def test_model_enforces_feature_and_language_limits(spark, sample_docs):
    model = fit_language_model(sample_docs, max_features=10)
    assert all(
        len(vocabulary) <= 10 * len(model.gains) for vocabulary in model.features
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_model(sample_docs, max_languages=2)


def test_classifies_and_filters_edge_case_documents(odd_docs):
    model = fit_language_model(odd_docs.filter(~is_held_out()))
    predictions = collect_sorted_rows(identify_languages(odd_docs, model))
    labels = {doc_id: lang for doc_id, _, lang, *_ in make_edge_case_rows_with_ids()}
    assert [row[0] for row in predictions] == sorted(
        row[0] for row in make_edge_case_rows_with_ids()
    )
    assert {doc_id for doc_id, lang, _ in predictions if lang == "und"} == {
        100,
        101,
        102,
        103,
    }
    assert all(
        lang == labels[doc_id] and 0.9 < score <= 1
        for doc_id, lang, score in predictions
        if 0 <= doc_id < 60
    )

    filtered = drop_unidentified(odd_docs, model)
    assert filtered.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(filtered, "doc_id") == [
        (doc_id,) for doc_id, _, score in predictions if score >= 0.5
    ]


def test_model_fitted_on_empty_data_predicts_undetermined(no_docs, odd_docs):
    model = fit_language_model(no_docs)
    assert collect_sorted_rows(identify_languages(no_docs, model)) == []
    assert set(
        collect_sorted_rows(identify_languages(odd_docs, model), "lang_pred", "score")
    ) == {("und", 0)}
    assert (
        drop_unidentified(odd_docs, model).count()
        == len(make_edge_case_rows_with_ids()) - 4
    )


def test_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, sample_docs, tmp_path
):
    masked_lang = F.when(is_held_out(), "xx").otherwise(F.col("lang"))
    sample_docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    predictions = (
        language_id(spark, str(tmp_path)).filter("held_out").join(sample_docs, "doc_id")
    )
    count, accuracy = predictions.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert count > 300 and accuracy > 0.98
