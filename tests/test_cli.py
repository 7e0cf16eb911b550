"""Tests for the CLI: stored data, console output and exit codes."""

from dataclasses import asdict

import pytest

from goalmouth.catalog import get_all_queries
from goalmouth.cli import main
from goalmouth.quality.gate import SqlCheck
from tests.compare import assert_same_result, collect_sorted_rows
from tests.feeds import (
    day,
    make_detail_response,
    document,
    goal,
    make_listing_response,
    match,
    write_files,
    write_parquet_rows,
)


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_load_writes_tables_before_quality_gate_fails(run, store, tmp_path, capsys):
    landing_dir = write_files(tmp_path / "landing", {"teams/team_1.json": {"id": 1}})
    assert run("load", landing_dir, store.root) == 1
    assert "table_name goals, observed 0" in capsys.readouterr().err
    assert store.read("teams").count() == 1

    write_files(
        tmp_path / "landing", {"matches/match_1.json": document(match(1, [goal(10)]))}
    )
    assert run("load", landing_dir, store.root) == 0
    assert run("sql", store.root, "SELECT goal_id FROM goals") == 0
    assert "1001" in capsys.readouterr().out
    assert run("inspect", store.root, "months") == 0
    assert "2022-02" in capsys.readouterr().out


def test_merge_fails_when_configured_check_fails(run, make_feed, store, capsys):
    check = asdict(SqlCheck(4, "SELECT count(*) FROM goals", expected_result=2))
    matches = [match(1, [goal(10)]), match(2, [goal(10)], batch_date=day(1))]
    feed_dir = make_feed(match_docs=matches, quality_checks=[check]).data_dir
    assert (
        run("merge", feed_dir, store.root, "--date", day(0), "--checks", feed_dir) == 1
    )
    assert "check_no 4, observed 1, minimum 2" in capsys.readouterr().err
    assert run("append", feed_dir, store.root, "--checks", feed_dir) == 0
    assert run("compact", store.root) == 0
    assert "goals: 2 files before, 1 after" in capsys.readouterr().out


def test_daily_job_reports_failed_batch_but_loads_later_batches(
    run, make_feed, store, tmp_path
):
    next_day_responses = [
        make_listing_response(1, batch_date=day(1)),
        make_detail_response(match(1, [goal(10)]), batch_date=day(1)),
    ]
    feed_dir = make_feed(
        api_responses=[make_listing_response(), *next_day_responses]
    ).data_dir
    date_args = ["--date", day(0), "--date", day(1)]
    assert run("daily", feed_dir, tmp_path / "staging", store.root, *date_args) == 1
    assert run("check", store.root) == 0


def test_load_backfill_and_merge_work_on_same_store(run, make_feed, store, tmp_path):
    files = {
        "matches/match_1.json": document(match(1, [goal(10)], status="suspended")),
        "teams/team_1.json": {"id": 1},
        "players/player_10.json": {"id": 10},
    }
    backfill_responses = [
        make_listing_response(2, batch_date=day(-9)),
        make_detail_response(match(2, status=""), batch_date=day(-9)),
    ]
    corrected_matches = [
        match(1, [goal(10), goal(11)], record_id=1),
        match(2, record_id=2),
    ]
    feed_dir = make_feed(
        api_responses=backfill_responses, match_docs=corrected_matches
    ).data_dir

    assert run("load", write_files(tmp_path / "landing", files), store.root) == 0
    assert (
        run("daily", feed_dir, tmp_path / "staging", store.root, "--date", day(-9)) == 0
    )
    assert run("merge", feed_dir, store.root) == 0
    assert [store.read(table).count() for table in ("teams", "players", "goals")] == [
        1,
        1,
        2,
    ]
    assert collect_sorted_rows(store.read("matches"), "status") == [
        ("complete",),
        ("complete",),
    ]


@pytest.mark.parametrize(
    "name", ["match_details", "top_scorers", "goal_involvement", "team_performance"]
)
def test_store_and_feed_produce_same_report(
    run, awkward_store, awkward_dir, tmp_path, name
):
    spark = awkward_store.spark
    output_path = str(tmp_path / "saved")
    assert run("report", name, awkward_store.root, "--save", output_path) == 0
    assert_same_result(
        spark.read.parquet(output_path),
        get_all_queries()[name](spark, awkward_dir).toArrow(),
    )


def test_save_sql_names_output_after_query_file(run, spark, awkward_store, tmp_path):
    write_files(tmp_path, {"sides.sql": "SELECT DISTINCT side FROM star.goals;"})
    assert run("save-sql", awkward_store.root, tmp_path, tmp_path / "sides.sql") == 0
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "sides"))) == [
        ("away",),
        ("home",),
    ]


def test_run_accepts_parameters_and_saves_report(run, spark, make_feed, tmp_path):
    feed_dir = make_feed(
        match_docs=[match(1), match(2, kickoff="2022-02-06 15:00")]
    ).data_dir
    output_path = str(tmp_path / "saved")
    assert (
        run(
            "run",
            "matches_on_day",
            feed_dir,
            "--set",
            "day=2022-02-05",
            "--save",
            output_path,
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path), "match_id") == [(1,)]


def test_monitor_processes_available_files_and_prints_totals(run, tmp_path, capsys):
    write_parquet_rows(
        tmp_path / "inbox" / "a.parquet", "match_docs", [match(1, [goal(4711)])]
    )
    assert run("monitor", "involvement", tmp_path / "inbox", tmp_path / "totals") == 0
    assert "4711" in capsys.readouterr().out


def test_usage_errors_exit_with_code_2(run, empty_dir, store):
    assert run("run", "no_such_report", empty_dir) == 2
    assert run("run", "top_scorers", empty_dir, "--set", "k=many") == 2
    assert run("run", "top_scorers", empty_dir, "--set", "colour=red") == 2
    assert run("sql", empty_dir, "DROP VIEW goals") == 2
    assert run("sql", store.root, "SELECT count(*) FROM goals") == 2
    assert run("load", f"{empty_dir}/misspelt", store.root) == 2


def test_list_prints_all_queries(run, capsys):
    assert run("list") == 0
    assert set(get_all_queries()) <= set(capsys.readouterr().out.split())
