"""Tests for suffix sorting and substring deduplication, against brute force."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from goalmouth.llm.arrays import counts_to_offsets
from goalmouth.llm.deep_shallow import sort_strings
from goalmouth.llm.queries import repeated_passages
from goalmouth.llm.substring_dedup import remove_duplicate_substrings
from tests.compare import collect_sorted_rows
from tests.llm.corpora import (
    make_edge_case_rows_with_ids,
    generate_text,
    make_documents_df,
)


def reference_substring_dedup(docs: list[tuple], window: int = 50) -> list[tuple]:
    docs = sorted((doc_id, (text or "").encode()) for doc_id, text, *_ in docs)
    first_doc_by_substring, results = {}, []
    for doc_id, text in docs:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                first_doc_by_substring.setdefault(text[start : start + window], doc_id)
                < doc_id
            ):
                duplicate_mask[start : start + window] = b"x" * window
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(text, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(text),
                [m.span() for m in re.finditer(b"x+", duplicate_mask)],
                deduped,
            )
        )
    return sorted(results)


def found(result) -> list[tuple]:
    rows = result.collect()
    return sorted(
        (r.doc_id, r.n_bytes, [*map(tuple, r.removed)], bytes(r.kept)) for r in rows
    )


@settings(max_examples=150, deadline=None)
@given(
    tails=st.lists(
        st.tuples(st.integers(0, 1), st.text("\x00\x01a\xff", max_size=3)), max_size=80
    ),
    shared=st.integers(0, 40),
    shallow_depth=st.sampled_from([8, 24]),
)
def test_sort_strings_matches_builtin_sort(tails, shared, shallow_depth):
    texts = [b"p" * shared + tail.encode("latin-1") for _, tail in tails]
    keys = [
        (bucket, len(text), text)
        for (bucket, _), text in zip(tails, texts, strict=True)
    ]
    buckets, lengths = (np.array([key[i] for key in keys], np.int64) for i in (0, 1))
    data = np.frombuffer(b"".join(texts), np.uint8)
    order, is_group_start = sort_strings(
        data, counts_to_offsets(lengths)[:-1], lengths, buckets, shallow_depth
    )
    expected = sorted(keys)
    assert [keys[i] for i in order] == expected
    assert is_group_start.tolist() == [
        i == 0 or key != expected[i - 1] for i, key in enumerate(expected)
    ]


def test_suffixes_with_long_common_prefixes_are_sorted():
    text = bytes(Random(1).choices(b"ab", [30, 1], k=5_000))
    starts = np.arange(len(text) - 79)
    order, _ = sort_strings(
        np.frombuffer(text, np.uint8), starts, starts * 0 + 80, starts * 0
    )
    assert [text[i : i + 80] for i in order] == sorted(text[i : i + 80] for i in starts)


def test_removes_duplicate_substrings_only_from_later_documents(spark):
    texts = ["..abcde..", "abcdeabcd", "xabc", "dex", "zzzzzzzzzz", "-bcde-abcd"]
    assert found(
        remove_duplicate_substrings(make_documents_df(spark, texts), window=4)
    ) == [
        (0, 9, [], b"..abcde.."),
        (1, 9, [(0, 9)], b""),
        (2, 4, [], b"xabc"),
        (3, 3, [], b"dex"),
        (4, 10, [], b"zzzzzzzzzz"),
        (5, 10, [(1, 5), (6, 10)], b"--"),
    ]


@pytest.mark.parametrize(
    ("window", "shard_bytes", "hot_count"),
    [(50, 4_000, 1_000), (50, 9_000, 3), (7, 9_000, 20)],
)
def test_overlapping_substrings_match_brute_force(
    spark, window, shard_bytes, hot_count
):
    rng = Random(window)
    source_text = generate_text(rng, 400, "bb")

    def sample_substring() -> str:
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.choice((30, 45, 49, 50, 51, 120))]

    texts = [
        "".join(sample_substring() + generate_text(rng, 2) for _ in range(n % 7))
        for n in range(150)
    ]
    result = remove_duplicate_substrings(
        make_documents_df(spark, texts), window, shard_bytes, hot_count
    )
    assert found(result) == reference_substring_dedup(list(enumerate(texts)), window)


@pytest.mark.parametrize("hot_count", [5, 10_000])
def test_repetitive_documents_match_brute_force(spark, hot_count):
    rng = Random(4)
    lines = [generate_text(rng, num_words) + "\n" for num_words in (1, 3, 6, 9, 14)]
    texts = [
        "".join(rng.choices(lines, k=3)) * rng.choice((1, 2, 30)) for _ in range(60)
    ]
    result = remove_duplicate_substrings(
        make_documents_df(spark, texts), shard_bytes=3_000, hot_count=hot_count
    )
    assert found(result) == reference_substring_dedup(list(enumerate(texts)))


def test_edge_case_documents_match_brute_force(odd_docs):
    assert found(
        remove_duplicate_substrings(odd_docs, shard_bytes=100_000)
    ) == reference_substring_dedup(make_edge_case_rows_with_ids())


def test_empty_input_returns_no_rows(no_docs):
    assert found(remove_duplicate_substrings(no_docs)) == []


def test_texts_are_shuffled_only_once(sample_docs):
    result = remove_duplicate_substrings(sample_docs, shard_bytes=100_000)
    result.collect()
    plan = (
        result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("FileScan") == 1 and "hashpartitioning" not in plan


def test_query_matches_brute_force(spark, sample_dir, sample_docs):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in reference_substring_dedup(
            sample_docs.collect()
        )
    ]
    assert collect_sorted_rows(repeated_passages(spark, sample_dir)) == expected
