"""Tests for SimHash fingerprints and their Hamming distance range join, against brute force."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from goalmouth.llm.popcount_join import (
    NUM_AXES,
    build_coarse_grid_masks,
    link_fingerprints,
    find_near_pairs,
    split_oversized_cells,
)
from goalmouth.llm.queries import near_copies
from goalmouth.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from tests.compare import create_df, collect_sorted_rows
from tests.llm.corpora import (
    make_edge_case_rows_with_ids,
    generate_text,
    make_documents_df,
)


def reference_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], radius: int = 4
) -> dict[int, int]:
    components = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in components else [root_id]
        while frontier:
            components |= dict.fromkeys(frontier, root_id)
            frontier = [
                candidate_id
                for candidate_id, bits in fingerprints.items()
                if candidate_id not in components
                and any(
                    (bits ^ fingerprints[doc_id]).bit_count() <= radius
                    for doc_id in frontier
                )
            ]
    return components


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate clusters by chaining small bit flips, with a third of the points near one centre."""
    rng = Random(3)
    fingerprints = [0, 2**64 - 1, 0x5555555555555555]
    while len(fingerprints) < count:
        base = rng.choice(
            [fingerprints[2], rng.choice(fingerprints), rng.getrandbits(64)]
        )
        fingerprints.append(
            base ^ sum(1 << n for n in rng.sample(range(64), rng.randint(0, 6)))
        )
    return fingerprints


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
def test_grid_refinement_matches_brute_force(radius):
    points = np.array(make_clustered_fingerprints(1_500), np.uint64)
    cells = np.arange(len(points)) % 2
    is_near = (np.bitwise_count(points[:, None] ^ points) <= radius) & (
        cells[:, None] == cells
    )
    pairs = np.concatenate(
        [np.column_stack(p) for p in find_near_pairs(cells, points, radius)]
    )
    assert sorted(np.sort(pairs).tolist()) == np.argwhere(np.triu(is_near, 1)).tolist()


@pytest.mark.parametrize("points", [10, 10**7, 10**10])
def test_any_four_axes_are_masked_out_by_at_least_one_coarse_grid(points):
    masks = build_coarse_grid_masks(points, 4)
    rng = Random(0)
    for _ in range(300):
        changed_bits = sum(3 << 2 * axis for axis in rng.sample(range(NUM_AXES), 4))
        assert any(mask & changed_bits == 0 for mask in masks)


@pytest.mark.parametrize("cell_points", [16, 1024])
def test_components_match_brute_force_with_and_without_splitting(spark, cell_points):
    fingerprints = dict(enumerate(make_clustered_fingerprints(600)))
    rows = [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints.items()]
    result = group_fingerprints(
        create_df(spark, "doc_id long, fingerprint long", rows), 4, cell_points
    )
    assert dict(
        collect_sorted_rows(result, "doc_id", "component_id")
    ) == reference_connected_components(fingerprints)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    cluster = sorted({1 << a | 1 << b for a in range(40) for b in range(40)})
    edges = link_fingerprints(
        create_df(spark, "id long, fingerprint long", [*enumerate(cluster)]), 4
    )
    assert (
        len(cluster) - 1
        <= edges.count()
        <= len(cluster) * len(build_coarse_grid_masks(len(cluster), 4))
    )


def test_splitting_bounds_cell_size_and_keeps_near_pairs_colocated(spark):
    rng = Random(3)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << n for n in rng.sample(range(44, 64), 4)) for _ in range(500)
    }
    rows = [(i, to_signed_int64(bits), 0) for i, bits in enumerate(cluster)]
    split_df = split_oversized_cells(
        create_df(spark, "id long, fingerprint long, cell long", rows), 4, 100
    )
    cells, cell_sizes = defaultdict(set), Counter()
    for fingerprint, cell in collect_sorted_rows(split_df, "fingerprint", "cell"):
        cells[fingerprint % 2**64].add(cell)
        cell_sizes[cell] += 1
    assert max(cell_sizes.values()) <= 100
    near_pairs = [
        (a, b) for a, b in combinations(cluster, 2) if (a ^ b).bit_count() <= 4
    ]
    assert near_pairs and all(cells[a] & cells[b] for a, b in near_pairs)


def test_pair_search_skips_pairs_within_same_component():
    hypercube = np.arange(1 << 12, dtype=np.uint64)
    components = (hypercube == 0).astype(np.int64)
    pairs = find_near_pairs(
        np.zeros(len(hypercube), np.int64), hypercube, 4, lambda: components
    )
    actual = sorted(
        sorted(pair) for left, right in pairs for pair in zip(left, right, strict=True)
    )
    assert actual == [[0, n] for n in range(1, len(hypercube)) if n.bit_count() <= 4]


def test_edge_case_documents_match_brute_force(odd_docs):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text, *_ in make_edge_case_rows_with_ids()
    }
    components = reference_connected_components(fingerprints)
    expected = sorted(
        (n, to_signed_int64(fingerprints[n]), components[n])
        for n, *_ in make_edge_case_rows_with_ids()
    )
    assert collect_sorted_rows(find_near_duplicates(odd_docs)) == expected
    assert [components[doc_id] for doc_id in (100, 101, 102, 104, 105)] == [
        100,
        100,
        100,
        0,
        0,
    ]


def test_drops_near_duplicate_and_keeps_distinct_documents(spark):
    rng = Random(2)
    original = generate_text(rng, 2_000)
    texts = [
        generate_text(rng, 2_000),
        original,
        original + " edited",
        generate_text(rng, 2_000),
    ]
    assert collect_sorted_rows(
        drop_near_duplicates(make_documents_df(spark, texts)), "doc_id"
    ) == [(0,), (1,), (3,)]


def test_empty_input_returns_no_rows(no_docs):
    assert collect_sorted_rows(find_near_duplicates(no_docs)) == []


def test_query_matches_brute_force(spark, sample_dir, sample_docs):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text) for row in sample_docs.collect()
    }
    components = reference_connected_components(fingerprints)
    expected = sorted(
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    )
    assert collect_sorted_rows(near_copies(spark, sample_dir)) == expected
