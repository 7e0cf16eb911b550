"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import Column

from goalmouth.functions import goals, kickoff, poisson, text
from tests.compare import create_df, collect_sorted_rows
from tests.feeds import to_epoch_seconds


def evaluate_expressions(
    spark, schema: str, rows: list[tuple], *expressions: Column
) -> list[tuple]:
    """Evaluate the expressions on each row and return the results in input order."""
    input_df = create_df(
        spark, f"row_no int, {schema}", [(n, *row) for n, row in enumerate(rows)]
    )
    result_columns = [
        expression.alias(f"result_{i}") for i, expression in enumerate(expressions)
    ]
    return [
        row[1:]
        for row in collect_sorted_rows(input_df.select("row_no", *result_columns))
    ]


def test_date_parts_use_utc(spark):
    timestamps = [
        (to_epoch_seconds("2022-01-01 23:59:59"),),
        (to_epoch_seconds("2022-02-06 00:00"),),
        (-1,),
        (None,),
    ]
    date_parts = [
        kickoff.kickoff_timestamp(),
        kickoff.kickoff_hour(),
        kickoff.kickoff_day(),
        kickoff.kickoff_week(),
        kickoff.kickoff_month(),
        kickoff.kickoff_year(),
        kickoff.kickoff_weekday(),
    ]
    assert evaluate_expressions(spark, "date_unix long", timestamps, *date_parts) == [
        (datetime(2022, 1, 1, 23, 59, 59), 23, 1, 52, 1, 2022, 7),
        (datetime(2022, 2, 6), 0, 6, 5, 2, 2022, 1),
        (datetime(1969, 12, 31, 23, 59, 59), 23, 31, 1, 12, 1969, 4),
        (None,) * 7,
    ]
    labels = [kickoff.day_label(), kickoff.month_label(), kickoff.week_start()]
    assert evaluate_expressions(spark, "date_unix long", timestamps[:2], *labels) == [
        ("2022-01-01", "2022-01", date(2021, 12, 27)),
        ("2022-02-06", "2022-02", date(2022, 1, 31)),
    ]


def test_parse_goal_clock_accepts_only_valid_formats(spark):
    valid_clocks = {"7": (7, 0), "007": (7, 0), "90+3": (90, 3), "120+10": (120, 10)}
    invalid_clocks = [
        None,
        "",
        "HT",
        "72'",
        " 46",
        "46\n",
        "1234",
        "45+",
        "1+2+3",
        "٤٥",
    ]
    rows = [(clock,) for clock in [*valid_clocks, *invalid_clocks]]
    actual = evaluate_expressions(
        spark, "time string", rows, *goals.parse_goal_clock().values()
    )
    assert actual == [*valid_clocks.values(), *[(None, None)] * len(invalid_clocks)]


def test_classify_goal_requires_exact_marker(spark):
    markers = [(None,), ("(PG)",), ("(OG)",), ("(pg)",), ("",), ("o.g.",)]
    goal_types = goals.classify_goal(), goals.classify_goal(own_goal_marker="o.g.")
    assert evaluate_expressions(spark, "extra string", markers, *goal_types) == [
        ("regular", "regular"),
        ("penalty", "penalty"),
        ("own_goal", "other"),
        ("other", "other"),
        ("other", "other"),
        ("other", "own_goal"),
    ]


def test_goal_ids_are_unique_when_packing_would_overflow_or_collide(spark):
    goal_keys = [
        (42, 3),
        (42, 1003),
        (43, 3),
        (2**63 - 1, 1),
        (2**63 // 1000, 999),
        (-5, 1),
        (0, 1),
    ]
    ids = [
        row[0]
        for row in evaluate_expressions(
            spark, "match_id long, goal_no int", goal_keys, goals.goal_id()
        )
    ]
    assert ids[0] == 42_003
    assert None not in ids and len(set(ids)) == len(goal_keys)


def test_parses_integers_and_ids_from_strings(spark):
    expected = {
        "178": (178, 178, 178),
        " 0178 ": (178, 178, None),
        "-1": (None, None, -1),
        "1234567890": (None, 1234567890, 1234567890),
        **dict.fromkeys(["1.81", "", "\t7", "7\n", "9" * 19, None], (None, None, None)),
    }
    parsers = text.parse_int("v"), text.parse_id("v"), text.parse_canonical_id("v")
    assert evaluate_expressions(
        spark, "v string", [(v,) for v in expected], *parsers
    ) == [*expected.values()]


def test_labels_are_null_when_any_input_is_null(spark):
    schema = (
        "home_name string, homegoalcount long, awaygoalcount long, away_name string"
    )
    matches = [("Home", 3, 1, "Away "), ("Home", None, 1, "Away"), (None, 3, 1, "Away")]
    assert evaluate_expressions(
        spark, schema, matches, text.fixture_label(), text.scoreline()
    ) == [
        ("Home vs Away ", "Home 3-1 Away "),
        ("Home vs Away", None),
        (None, None),
    ]


def test_poisson_probabilities_match_reference_across_counts_and_extreme_means(spark):
    def reference_pmf(mean: float, n: int) -> float:
        return math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))

    cases = [(mean, n) for mean in (0.01, 1.3, 18.0, 1e9, 1e300) for n in range(21)]
    probabilities = poisson.poisson_pmf("n", "mean"), poisson.poisson_prob_below(
        "n", "mean"
    )
    assert evaluate_expressions(spark, "mean double, n int", cases, *probabilities) == [
        pytest.approx(
            (reference_pmf(mean, n), sum(reference_pmf(mean, k) for k in range(n)))
        )
        for mean, n in cases
    ]
