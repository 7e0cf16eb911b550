"""Tests that each pipeline stage applies its transformation to the previous stage's output."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, main, run
from goalmouth.sources.scratch import materialize


def ids_in(docs) -> Counter:
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_chained_stages_transform_edge_case_documents(spark, odd_docs):
    results, docs = [], odd_docs
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, ""))
        results.append(docs)
    assert all(result.dtypes == odd_docs.dtypes for result in results[:-1])

    filtered, exact_deduped, near_deduped, mixed = map(ids_in, results[:-1])
    assert set(range(60)) <= set(filtered) and not {None, 100, 101, 102, 103} & set(
        filtered
    )
    assert filtered - exact_deduped == {0: 1, 2: 1, 4: 2}
    assert 105 in exact_deduped - near_deduped and set(
        exact_deduped - near_deduped
    ) <= {1, 105}
    assert set(mixed) < set(near_deduped) and max(mixed.values()) == 3
    assert ids_in(results[-1].filter("start = 0")) == mixed


@pytest.mark.parametrize("stage", dict(STAGES))
def test_stage_handles_edge_case_and_empty_input_in_isolation(
    spark, odd_docs, no_docs, stage
):
    output_ids = ids_in(dict(STAGES)[stage](spark, odd_docs, ""))
    assert output_ids and set(output_ids) <= set(ids_in(odd_docs)) - {None}
    assert dict(STAGES)[stage](spark, no_docs, "").collect() == []


def test_run_packs_distinct_texts_without_gaps(spark, sample_dir, sample_docs):
    pieces = run(spark, sample_dir)
    total_tokens, max_sequence_id = pieces.selectExpr(
        "sum(length)", "max(sequence_id)"
    ).first()
    assert max_sequence_id == (total_tokens - 1) // 1024
    packed_docs = sample_docs.join(pieces, "doc_id", "left_semi")
    assert packed_docs.select("text").distinct().count() == packed_docs.count() > 500


def test_cli_writes_sequences_and_resumes_from_checkpoints(
    spark, odd_docs, tmp_path, caplog
):
    def run_cli(output_dir: str) -> list:
        main(
            [str(tmp_path), f"{tmp_path}/{output_dir}", "--work", f"{tmp_path}/work"],
            spark,
        )
        return (
            spark.read.parquet(f"{tmp_path}/{output_dir}")
            .orderBy("sequence_id")
            .collect()
        )

    with pytest.raises(SystemExit):
        run_cli("without_documents")
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    sequences = run_cli("first")
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {len(row.input_ids) for row in sequences} == {1024}

    assert run_cli("second") == sequences
    assert caplog.text.count("from an earlier run") == len(STAGES)
    with pytest.raises(SystemExit):
        run_cli("first")
