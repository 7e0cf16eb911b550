"""Test that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from goalmouth.analytics import queries as reports
from goalmouth.analytics.sketches import (
    estimate_distinct_scorers,
    write_monthly_scorer_sketches,
)
from tests.compare import get_ground_truth, collect_sorted_rows


@pytest.mark.parametrize("feed", ["sample_dir", "awkward_dir"])
def test_distinct_scorer_estimates_are_within_five_percent(spark, request, feed):
    data_dir = request.getfixturevalue(feed)
    assert collect_sorted_rows(reports.approx_distinct_scorers(spark, data_dir)) == [
        (period, goals, pytest.approx(scorers, rel=0.05))
        for period, goals, scorers in get_ground_truth("scorers_per_period", data_dir)
    ]


def test_monthly_sketch_size_is_bounded_at_high_cardinality(spark, tmp_path):
    goals_df = spark.range(500_000).selectExpr("id AS player_id", "0L AS date_unix")
    path = str(tmp_path)
    write_monthly_scorer_sketches(goals_df, path)
    assert len(spark.read.parquet(path).first().sketch) < 17_000
    assert estimate_distinct_scorers(spark, path).first().scorers == pytest.approx(
        500_000, rel=0.05
    )


@pytest.mark.parametrize("feed", ["sample_dir", "awkward_dir"])
def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, request, feed):
    data_dir = request.getfixturevalue(feed)
    ground_truth = get_ground_truth("sorted_match_measures", data_dir)
    rows = collect_sorted_rows(reports.approx_match_quantiles(spark, data_dir))
    for (*expected_group, values), (*actual_group, n, p10, p50, p90) in zip(
        ground_truth, rows, strict=True
    ):
        assert (actual_group, n) == (expected_group, len(values))
        tolerance = n / 100 + 1
        for quantile, value in ((0.1, p10), (0.5, p50), (0.9, p90)):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * n <= max_rank + tolerance
            )
