"""Tests that source targets follow the weights and are met as closely as whole documents allow."""

import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from goalmouth.llm.mixing import (
    apply_mix,
    solve_bounded_knapsack,
    assign_cyclic_weights,
    fit_budget,
    plan_mix,
)
from goalmouth.llm.queries import source_mix
from tests.compare import create_df, collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows_with_ids


def corpus(spark, sizes_by_source: dict):
    source_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(source_sizes)
    ]
    return create_df(spark, "doc_id long, text string, source string", rows)


def get_allocations_by_source(plan) -> dict:
    allocations = plan.selectExpr("source", "target", "size * copies AS taken")
    rows = allocations.groupBy("source", "target").sum("taken").collect()
    return {source: (target, allocated) for source, target, allocated in rows}


def reference_targets(docs: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, _, source, *_ in docs:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}, {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in weights.items()
            if weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in weights.items()
            }
        capped |= over_cap
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in over_cap
        }


@settings(max_examples=200, deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4),
    st.integers(0, 300),
)
def test_knapsack_finds_closest_sum(counts_by_size, budget):
    sizes = np.array(list(counts_by_size), np.int64)
    counts = np.array(list(counts_by_size.values()), np.int64)
    selected_counts = solve_bounded_knapsack(
        sizes, counts, budget, np.random.default_rng(0)
    )
    sums = {int(sizes @ choice) for choice in product(*(range(n + 1) for n in counts))}
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert sizes @ selected_counts == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    sizes = np.arange(1, 5_000)
    counts = 10**10 // sizes
    budget = int(sizes @ counts) // 3
    selected_counts = fit_budget(sizes, counts, budget, 1 << 17, seed=0)
    assert sizes @ selected_counts == budget
    assert np.allclose(selected_counts / counts, 1 / 3, atol=1e-3)


def test_sources_are_weighted_in_code_point_order_with_null_last(spark):
    docs = corpus(spark, dict.fromkeys(["😀", None, "a", "￿", "Z"], [1]))
    expected = {"Z": 1, "a": 2, "￿": 3, "😀": 1, None: 2}
    assert dict(assign_cyclic_weights(docs).collect()) == expected


def test_excess_budget_of_capped_source_is_redistributed_by_weight(spark):
    docs = corpus(spark, {"a": [50, 20, 17, 10, 3], "b": [7, 11], "c": [2]})
    plan = plan_mix(docs, assign_cyclic_weights(docs))
    assert get_allocations_by_source(plan) == {
        "a": (60, 60),
        "b": (54, 54),
        "c": (6, 6),
    }


def test_tie_breaking_depends_on_seed_not_partitioning(spark):
    docs = corpus(
        spark, {"a": [5] * 3_000, "b": Random(0).choices(range(1, 30), k=600)}
    )
    weights = create_df(spark, "source string, weight double", [("a", 1.0), ("b", 3.0)])
    plan = plan_mix(docs, weights, knapsack_budget=100)
    assert all(
        abs(target - allocated) <= 2.5
        for target, allocated in get_allocations_by_source(plan).values()
    )
    assert collect_sorted_rows(plan) == collect_sorted_rows(
        plan_mix(docs.repartition(5), weights, knapsack_budget=100)
    )
    assert collect_sorted_rows(plan) != collect_sorted_rows(
        plan_mix(docs, weights, seed=1, knapsack_budget=100)
    )


def test_source_without_weight_gets_zero_allocation(spark):
    docs = corpus(spark, {"a": [4, 4], "b": [8]})
    plan = plan_mix(
        docs, create_df(spark, "source string, weight double", [("a", 1.0)])
    )
    assert get_allocations_by_source(plan) == {"a": (16, 16), "b": (0, 0)}


def test_edge_case_documents_are_mixed_as_planned(odd_docs):
    plan = plan_mix(odd_docs, assign_cyclic_weights(odd_docs))
    rows, planned_copies = plan.collect(), Counter()
    for row in rows:
        assert 0 <= row.copies <= (3 if row["size"] else 0)
        planned_copies[row.doc_id] += row.copies
    assert len(rows) == len(make_edge_case_rows_with_ids())
    assert {row.source: row.target for row in rows} == pytest.approx(
        reference_targets(make_edge_case_rows_with_ids())
    )
    mixed_docs = apply_mix(odd_docs, plan)
    assert mixed_docs.dtypes == odd_docs.dtypes
    assert Counter(row.doc_id for row in mixed_docs.collect()) == planned_copies


def test_empty_or_blank_input_allocates_nothing(spark, no_docs):
    assert plan_mix(no_docs, assign_cyclic_weights(no_docs)).collect() == []
    blank_docs = corpus(spark, {"a": [0, 0]})
    assert get_allocations_by_source(
        plan_mix(blank_docs, assign_cyclic_weights(blank_docs))
    ) == {"a": (0, 0)}


def test_query_meets_every_target(spark, sample_dir, sample_docs):
    allocations = get_allocations_by_source(source_mix(spark, sample_dir))
    doc_rows = sample_docs.collect()
    assert {s: target for s, (target, _) in allocations.items()} == pytest.approx(
        reference_targets(doc_rows)
    )
    assert all(
        abs(target - allocated) <= 0.001 * target
        for target, allocated in allocations.values()
    )
