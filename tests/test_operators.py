"""Test the generic operators against brute-force implementations in plain Python."""

import math
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from goalmouth.operators.graphs import connected_components, joining_to_edges, page_rank
from goalmouth.operators.joins import lookup_join, filter_by_keys
from goalmouth.operators.neighbours import nearest_neighbours
from goalmouth.operators.ranking import with_shared_rank
from goalmouth.operators.sequences import (
    with_lookback_columns,
    with_running_aggregates,
    find_value_runs,
    compute_streaks,
)
from tests.compare import create_df, collect_sorted_rows

BLOCK_LENGTHS = [1, 25, 10_000]


@pytest.fixture(scope="module")
def sequences() -> dict[int, list[tuple[int, int]]]:
    """Return sorted (time, value) pairs per key. Key 0 is a hot key; key 1 has a constant value."""
    rng = Random(3)
    lengths = {0: 300, 1: 40, 2: 1, 3: 2, 4: 17}
    return {
        key: [
            (time, 1 if key == 1 else rng.choice([0, 1, 1, 1, 2]))
            for time in sorted(rng.sample(range(600), length))
        ]
        for key, length in lengths.items()
    }


@pytest.fixture(scope="module")
def events(spark, sequences):
    rows = [(key, *event) for key, sequence in sequences.items() for event in sequence]
    return create_df(spark, "key int, time int, value int", rows)


@pytest.mark.parametrize("block_length", BLOCK_LENGTHS)
def test_lookback_spans_block_boundaries(events, sequences, block_length):
    def build_columns(window):
        return {"previous": F.collect_list("time").over(window.rowsBetween(-3, -1))}

    result_df = with_lookback_columns(
        events, "key", ["time"], F.floor(F.col("time") / block_length), 3, build_columns
    )
    assert collect_sorted_rows(result_df, "key", "time", "previous") == [
        (key, time, [prev_time for prev_time, _ in sequence[max(0, n - 3) : n]])
        for key, sequence in sequences.items()
        for n, (time, _) in enumerate(sequence)
    ]


@pytest.mark.parametrize("block_length", BLOCK_LENGTHS)
def test_running_aggregates_span_block_boundaries(events, sequences, block_length):
    block = F.floor(F.col("time") / block_length)
    aggregates = {"value": F.sum, "time": F.max}
    result_df = with_running_aggregates(events, "key", ["time"], block, aggregates)
    assert collect_sorted_rows(
        result_df, "key", "time", "value_before", "time_before"
    ) == [
        (
            key,
            time,
            *(
                (sum(v for _, v in sequence[:n]), sequence[n - 1][0])
                if n
                else (None, None)
            ),
        )
        for key, sequence in sequences.items()
        for n, (time, _) in enumerate(sequence)
    ]


@pytest.mark.parametrize("block_length", BLOCK_LENGTHS)
def test_streaks_span_block_boundaries(events, sequences, block_length):
    expected = []
    for key, sequence in sequences.items():
        longest = current = 0
        for _, value in sequence:
            current = current + 1 if value > 0 else 0
            longest = max(longest, current)
        expected.append((key, longest, current, 0, 0))
    conditions = {"positive": F.col("value") > 0, "negative": F.col("value") < 0}
    block = F.floor(F.col("time") / block_length)
    assert (
        collect_sorted_rows(compute_streaks(events, "key", ["time"], block, conditions))
        == expected
    )


@pytest.mark.parametrize("block_length", BLOCK_LENGTHS)
def test_value_runs_merge_across_block_boundaries(events, sequences, block_length):
    expected = []
    for key, sequence in sequences.items():
        runs = [list(run) for _, run in groupby(sequence, key=lambda event: event[1])]
        for run_number, (run, next_run) in enumerate(
            pairwise([*runs, [(None, None)]]), start=1
        ):
            (start_time, value), (end_time, _), (next_time, next_value) = (
                run[0],
                run[-1],
                next_run[0],
            )
            expected.append(
                (key, run_number, value, start_time, end_time, next_value, next_time)
            )
    block = F.floor(F.col("time") / block_length)
    assert (
        collect_sorted_rows(find_value_runs(events, "key", "time", block, "value"))
        == expected
    )


def test_ties_share_a_rank(events, sequences):
    assert collect_sorted_rows(
        with_shared_rank(events, ["key"], ["value"], "rank"), "key", "time", "rank"
    ) == [
        (key, time, 1 + sum(other > value for _, other in sequence))
        for key, sequence in sequences.items()
        for time, value in sequence
    ]


def test_ranks_continue_across_buckets_of_any_size(spark):
    scores = [
        (0, 0),
        (0, -3),
        (1, 5),
        (3, 0),
        (3, 0),
        (4, -1),
        (4, 2),
        (1000, 0),
        (2**62, 0),
    ]
    ranked_df = with_shared_rank(
        create_df(spark, "a long, b long", scores), [], ["a", "b"], "rank"
    )
    assert collect_sorted_rows(ranked_df) == sorted(
        (*s, 1 + sum(other > s for other in scores)) for s in scores
    )


def test_lookup_join_matches_int_and_long_keys_and_keeps_unmatched_rows(spark):
    fact_df = create_df(spark, "key int, n int", [(1, 10), (2, 20), (None, 30)])
    dimension_df = create_df(
        spark, "key long, name string", [(1, "one"), (2**40, "huge"), (None, "none")]
    )
    result_df = lookup_join(fact_df, dimension_df, ["key"], spread_nulls_by="n")
    assert collect_sorted_rows(result_df) == [
        (None, 30, None),
        (1, 10, "one"),
        (2, 20, None),
    ]


def test_filter_by_keys_is_null_safe_and_ignores_duplicate_keys(spark):
    df = create_df(spark, "key int, value int", [(1, 10), (1, 11), (2, 20), (None, 30)])
    keys_df = create_df(spark, "key int", [(1,), (1,), (None,), (9,)])
    assert collect_sorted_rows(filter_by_keys(df, keys_df, ["key"])) == [
        (None, 30),
        (1, 10),
        (1, 11),
    ]


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = list(range(1_000, 1_500))
    star = list(range(50, 0, -1))
    pair = [2**62, -(2**62)]
    edges = [*pairwise(chain), *((star[0], leaf) for leaf in star[1:]), tuple(pair)]
    edges_df = create_df(
        spark, "source long, target long", edges + [(b, a) for a, b in edges]
    )
    assert collect_sorted_rows(
        connected_components(edges_df), "vertex", "component", "size"
    ) == sorted(
        (vertex, min(component), len(component))
        for component in (chain, star, pair)
        for vertex in component
    )


def test_edge_join_splits_high_degree_vertex_across_tasks(spark):
    edges = [*((0, leaf) for leaf in range(1, 601)), (1, 0), (2, 1)]
    values_df = create_df(
        spark, "source long, value string", [(0, "hub"), (1, "a"), (2, "b")]
    )
    edges_df = create_df(spark, "source long, target long", edges)
    with joining_to_edges(edges_df, edges_per_lane=10) as join_edges:
        joined_df = join_edges(values_df).withColumn("task", F.spark_partition_id())
        rows = collect_sorted_rows(joined_df, "source", "target", "value", "task")
    assert [row[:3] for row in rows] == [(s, t, ("hub", "a", "b")[s]) for s, t in edges]
    assert max(Counter(row[3] for row in rows).values()) < 200


@pytest.mark.parametrize(
    ("iterations", "dead_ends"), [(0, True), (12, True), (3, False)]
)
def test_page_rank_matches_power_iteration(spark, iterations, dead_ends):
    rng = Random(5)
    edges = [
        (rng.choice([0, rng.randrange(20)]), rng.randrange(5, 30)) for _ in range(120)
    ]
    if not dead_ends:
        edges += [(target, source) for source, target in edges]
    vertices = sorted({vertex for edge in edges for vertex in edge})
    out_degree = Counter(s for s, _ in edges)
    in_degree = Counter(t for _, t in edges)
    scores = dict.fromkeys(vertices, 1 / len(vertices))
    for _ in range(iterations):
        contributions = defaultdict(float)
        for source, target in edges:
            contributions[target] += scores[source] / out_degree[source]
        dangling_share = sum(scores[v] for v in vertices if not out_degree[v]) / len(
            vertices
        )
        scores = {
            v: 0.15 / len(vertices) + 0.85 * (contributions[v] + dangling_share)
            for v in vertices
        }

    rows = collect_sorted_rows(
        page_rank(create_df(spark, "source long, target long", edges), iterations, 0.85)
    )
    assert rows == [
        (v, in_degree[v], pytest.approx(scores[v], rel=1e-12)) for v in vertices
    ]


def make_skewed_points() -> list[tuple[float, float]]:
    """Generate points: a third at the origin, a line, dense and sparse clusters, and outliers."""
    rng = Random(11)
    return [
        *[(0.0, 0.0)] * 150,
        *[(0.0, rng.randrange(60) / 64) for _ in range(100)],
        *[(0.5 + rng.random() / 1e7, 0.5 + rng.random() / 1e7) for _ in range(80)],
        *[(rng.expovariate(3), rng.expovariate(5)) for _ in range(120)],
        (4_000.0, 0.0),
        (3.0, 900.0),
    ]


@pytest.mark.parametrize(
    "points", [make_skewed_points(), [(0.0, 0.0), (2.0, 1.0), (2.0, 1.0)], [(1.0, 1.0)]]
)
def test_nearest_neighbours_are_exact(spark, points):
    expected = []
    for point_id, (x, y) in enumerate(points):
        neighbours = sorted(
            (math.sqrt((x - x2) * (x - x2) + (y - y2) * (y - y2)), other_id)
            for other_id, (x2, y2) in enumerate(points)
            if other_id != point_id
        )
        expected += [
            (point_id, rank, other_id, dist)
            for rank, (dist, other_id) in enumerate(neighbours[:5], start=1)
        ]
    points_df = create_df(
        spark, "id long, x double, y double", [(n, *p) for n, p in enumerate(points)]
    )
    assert collect_sorted_rows(nearest_neighbours(points_df, 5)) == expected
