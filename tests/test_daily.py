"""Tests for the daily batch job."""

import json
import logging

import pytest

from goalmouth.plans.daily import run_daily_batches
from goalmouth.plans.load import rebuild
from tests.compare import collect_sorted_rows
from tests.feeds import (
    list_data_files,
    day,
    make_detail_response,
    goal,
    make_listing_response,
    match,
    response,
)

RESPONSES = [
    make_listing_response(1, batch_date=day(0)),
    make_detail_response(match(1, lineups={"home": [10, 11]}), batch_date=day(0)),
    # Synthetic response simulating a failed API call.
    make_listing_response(batch_date=day(1), body="<html>Bad gateway</html>"),
    make_listing_response(1, 2, batch_date=day(2), max_page=2),
    make_listing_response(2, 3, 4, batch_date=day(2), page=2, max_page=2),
    make_detail_response(match(1, [goal(10)]), batch_date=day(2)),
    make_detail_response(match(2), batch_date=day(2)),
    make_detail_response(match(2, [goal(10)], [goal(20)]), batch_date=day(2)),
    make_detail_response(match(3, kickoff="2022-02-07 20:00"), batch_date=day(2)),
    make_detail_response(match(9, [goal(10)]), batch_date=day(2)),
    response("team", [{"id": 1, "name": "Harbour Town"}], "1", batch_date=day(3)),
    response("player", [{"id": 10}, {"id": 10}], "10", batch_date=day(3)),
]
EXPECTED_REPORT = [
    (day(0), 1, 1, 1, 0, 1, False),
    (day(1), 0, 0, 0, 0, 0, False),
    (day(2), 4, 3, 2, 2, 1, True),
]


@pytest.fixture(scope="module")
def responses(make_feed):
    return make_feed(api_responses=RESPONSES).table("api_responses")


def test_single_day_runs_and_full_rerun_produce_same_report(
    responses, store, tmp_path, caplog
):
    staging_dir = str(tmp_path / "staging")
    for offset, expected in enumerate(EXPECTED_REPORT):
        assert collect_sorted_rows(
            run_daily_batches(responses, staging_dir, store, [day(offset)])
        ) == [expected]
    assert sum(record.levelno == logging.ERROR for record in caplog.records) == 2

    assert (
        collect_sorted_rows(run_daily_batches(responses, staging_dir, store))
        == EXPECTED_REPORT
    )
    assert collect_sorted_rows(store.read("matches"), "match_id") == [(1,), (2,), (3,)]
    for table, expected_count in {
        "goals": 2,
        "time": 2,
        "teams": 1,
        "players": 1,
    }.items():
        assert store.read(table).count() == expected_count


def test_rows_from_other_loads_satisfy_gate_but_are_excluded_from_batch_counts(
    responses, make_feed, store
):
    rebuild(store, make_feed(match_docs=[match(7, [goal(10)], batch_date=day(0))]))
    report_df = run_daily_batches(responses, f"{store.root}/staging", store, [day(0)])
    assert collect_sorted_rows(report_df) == [(day(0), 1, 1, 1, 0, 0, True)]


def test_staging_retains_full_documents_until_overwritten_by_rerun(
    responses, make_feed, store, tmp_path
):
    staging_dir = tmp_path / "staging"

    def read_staged_payloads() -> dict:
        lines = [
            line
            for path in list_data_files(staging_dir)
            for line in path.read_text().splitlines()
        ]
        return {record["endpoint"]: record["data"] for record in map(json.loads, lines)}

    run_daily_batches(responses, str(staging_dir), store, [day(0)])
    assert read_staged_payloads()["match"]["lineups"] == {"home": [10, 11]}
    empty_listing_df = make_feed(api_responses=[make_listing_response()]).table(
        "api_responses"
    )
    run_daily_batches(empty_listing_df, str(staging_dir), store, [day(0)])
    assert read_staged_payloads() == {"todays-matches": []}
