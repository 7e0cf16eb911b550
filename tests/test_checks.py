"""Tests for ad hoc SQL and SQL-based quality checks on the stored tables."""

from functools import partial

import duckdb
import pytest

from goalmouth.crosscheck import prepend_ctes
from goalmouth.plans.adhoc_sql import NotAQuery, run_sql, save_reports
from goalmouth.plans.load import rebuild
from goalmouth.quality import gate
from goalmouth.quality.queries import run_sql_checks
from goalmouth.session import run_concurrently
from goalmouth.star.store import StarStore
from tests.compare import collect_sorted_rows, run_in_duckdb
from tests.feeds import list_data_files, goal, match, season


@pytest.fixture(scope="module")
def loaded(spark, make_feed) -> StarStore:
    matches = [
        match(1, [goal(10), goal(10), goal(11)]),
        match(2, stadium_name="star.goals"),
    ]
    return rebuild(
        StarStore(spark), make_feed(match_docs=matches, player_seasons=[season(10)])
    )


def test_supports_quoted_and_qualified_table_names(loaded):
    query = """select match_id, t.year from "star"."matches" m, "time" t
              where m.date_unix = t.date_unix and stadium_name = 'star.goals';"""
    assert collect_sorted_rows(run_sql(loaded, query)) == [(2, 2022)]
    assert collect_sorted_rows(
        run_sql(loaded, "SELECT count(*) FROM scouting.goals", "scouting")
    ) == [(3,)]
    assert loaded.spark.sql('SELECT "text again"').first()[0] == "text again"


def test_queries_and_checks_support_ctes_aliases_and_comments(make_feed, store):
    rebuild(store, make_feed(match_docs=[match(1, [goal(10, "5"), goal(10, "50")])]))
    expected = {
        """WITH goals AS (SELECT * FROM star.goals WHERE minute > 45)
           SELECT (SELECT count(*) FROM star.goals) - count(*) FROM goals""": 1,
        """SELECT count(*) FROM goals star WHERE EXISTS
           (SELECT 1 FROM goals g WHERE g.match_id = star.match_id AND g.time <> star.time)""": 2,
        "-- the scout's check\nSELECT count(*) FROM star.goals WHERE side = 'home'": 2,
        "SELECT count(*) FROM goals; -- all": 2,
    }
    assert {query: run_sql(store, query).first()[0] for query in expected} == expected
    report_df = gate.evaluate_sql_checks(
        store, [gate.SqlCheck(*check) for check in enumerate(expected)]
    )
    assert collect_sorted_rows(report_df, "check_no", "observed") == list(
        enumerate(expected.values())
    )


def test_concurrent_store_queries_are_isolated_and_leave_catalog_clean(
    spark, loaded, store
):
    def count_goals(star_store: StarStore) -> int:
        return run_sql(star_store, "SELECT count(*) FROM star.goals").first()[0]

    counts = run_concurrently(
        spark, [partial(count_goals, star_store) for star_store in (loaded, store) * 2]
    )
    assert counts == [3, 0, 3, 0]
    assert not spark.catalog.databaseExists("star") and not spark.catalog.tableExists(
        "goals"
    )


def test_save_reports_overwrites_previous_output_but_not_stored_tables(
    loaded, tmp_path
):
    for min_player_id in (0, 11):
        query = (
            f'SELECT player_id FROM "scouting".goals WHERE player_id >= {min_player_id}'
        )
        reports = save_reports(loaded, {"scorers": query}, str(tmp_path), "scouting")
    assert collect_sorted_rows(reports["scorers"]) == [(11,)]
    for name, output_dir in [
        ("goals", loaded.root),
        ("a", loaded.path("goals")),
        ("..", tmp_path),
    ]:
        with pytest.raises(ValueError, match="stored tables|cannot be the name"):
            save_reports(loaded, {name: "SELECT 1"}, str(output_dir))


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW goals",
        "INSERT INTO star.goals SELECT * FROM goals",
        "FROM goals INSERT INTO goals SELECT *",
        "BEGIN INSERT INTO goals SELECT * FROM goals; END",
        "INSERT OVERWRITE DIRECTORY '{goals}' USING parquet SELECT 1",
        "WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{goals}' USING parquet SELECT * FROM t",
        "SET spark.sql.shuffle.partitions = 1",
        "SELECT 1; DROP VIEW goals",
        "RESET",
        "",
    ],
)
def test_rejects_non_query_statements(loaded, statement):
    files_before = list_data_files(loaded.root)
    with pytest.raises(NotAQuery):
        run_sql(loaded, statement.format(goals=loaded.path("goals")))
    assert list_data_files(loaded.root) == files_before


def test_reports_all_checks_and_raises_first_failure(loaded):
    cases = [
        ("SELECT count(*) FROM goals", "star", 2, 3, True),
        ("SELECT count(*), 'more' FROM star.goals", "star", 3, 3, True),
        ("SELECT count(*) FROM goals", "star", 4, 3, False),
        ("SELECT match_id FROM matches ORDER BY 1 DESC", "star", 2, 2, True),
        ("SELECT count(*) FROM goals", "star", None, 3, False),
        ("SELECT count(*) FROM goals", "Star", 1, None, False),
        *[
            (invalid_check_sql, "star", 0, None, False)
            for invalid_check_sql in (
                None,
                "SELECT count(*) FROM referees",
                "SELECT match_id DIV 0 FROM matches",
                "SELECT match_id FROM matches WHERE false",
                "SELECT max(team_id) FROM teams",
                "SELECT 1.5",
                "SELECT '3'",
                "SELECT true",
                "DROP VIEW goals",
            )
        ],
    ]
    checks = [gate.SqlCheck(check_no, *case[:3]) for check_no, case in enumerate(cases)]
    report_df = gate.evaluate_sql_checks(loaded, checks[::-1])
    assert collect_sorted_rows(report_df) == [
        (check_no, observed, minimum, passed, check_no == 2)
        for check_no, (_, _, minimum, observed, passed) in enumerate(cases)
    ]
    with pytest.raises(gate.QualityError, match="check_no 2, observed 3, minimum 4"):
        gate.enforce_checks(report_df)


def test_row_count_checks_require_matches_and_goals_but_not_teams(loaded, store):
    gate.enforce_checks(gate.check_row_counts(loaded))
    with pytest.raises(
        gate.QualityError, match="table_name goals, observed 0, minimum 1"
    ):
        gate.enforce_checks(gate.check_row_counts(store))


def test_configured_check_results_match_duckdb(spark, sample_dir):
    time_cte = "WITH time AS (SELECT dayofweek(ko_ts) + 1 AS weekday FROM matches) "
    checks = run_in_duckdb("SELECT check_no, check_sql FROM quality_checks", sample_dir)
    observed = dict(
        collect_sorted_rows(run_sql_checks(spark, sample_dir), "check_no", "observed")
    )
    assert len(observed) == len(checks)
    for check_no, statement in collect_sorted_rows(checks):
        try:
            expected = run_in_duckdb(prepend_ctes(time_cte + statement), sample_dir)
        except duckdb.CatalogException:
            assert observed[check_no] is None, statement
        else:
            assert observed[check_no] == collect_sorted_rows(expected)[0][0], statement
