"""Tests that a resumed run skips completed stages and never reuses a stale checkpoint."""

from collections.abc import Callable

import pytest
from pyspark.errors import PySparkException

from goalmouth.llm.resuming import run_with_checkpoints
from tests.llm.corpora import make_documents_df


@pytest.fixture
def run_filters(spark, tmp_path) -> Callable[..., tuple[list[str], list[int]]]:
    """Provide a function that runs named filter stages over six documents.

    It returns the names of the executed stages and the remaining document IDs.
    """
    make_documents_df(spark, list("abcdef")).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    def run(**conditions: str) -> tuple[list[str], list[int]]:
        def make_stage(name: str):
            def apply_filter(spark, docs, data_dir):
                executed_stages.append(name)
                return docs.filter(conditions[name])

            return name, apply_filter

        executed_stages = []
        result = run_with_checkpoints(
            spark, [*map(make_stage, conditions)], str(tmp_path), f"{tmp_path}/work"
        )
        return executed_stages, sorted(row.doc_id for row in result.collect())

    return run


def test_run_resumes_from_failed_stage(run_filters, tmp_path):
    with pytest.raises(PySparkException, match="stopped"):
        run_filters(
            late="doc_id > 1", even="if(doc_id = 4, raise_error('stopped'), true)"
        )
    assert not list(tmp_path.glob("work/even-*"))

    assert run_filters(late="doc_id > 1", even="doc_id % 2 = 0") == (["even"], [2, 4])
    assert run_filters(late="doc_id > 1", even="doc_id % 2 = 0") == ([], [2, 4])


def test_renaming_stage_reruns_it_and_downstream_stages(run_filters):
    run_filters(all="true", late="doc_id > 1", even="doc_id % 2 = 0")
    rerun_result = run_filters(all="true", later="doc_id > 3", even="doc_id % 2 = 0")
    assert rerun_result == (["later", "even"], [4])


def test_new_documents_invalidate_empty_checkpoints(spark, run_filters, tmp_path):
    assert run_filters(new="text = 'z'", all="true") == (["new", "all"], [])
    assert run_filters(new="text = 'z'", all="true") == ([], [])
    make_documents_df(spark, ["z"]).write.parquet(
        str(tmp_path / "documents.parquet"), "append"
    )
    assert run_filters(new="text = 'z'", all="true") == (["new", "all"], [0])
