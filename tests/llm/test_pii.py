"""Tests for PII patterns, the semi-Markov CRF (against brute force) and held-out tagger accuracy.

All addresses and numbers in these tests are synthetic.
"""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from goalmouth.llm.pii import find_pii, fit_tagger, mask_pii
from goalmouth.llm.pii_examples import generate_synthetic_examples
from goalmouth.llm.pii_patterns import PII_KINDS, find_pattern_spans
from goalmouth.llm.queries import personal_data
from goalmouth.llm.semi_crf import Lattice, SemiCrf
from tests.compare import collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows_with_ids, make_documents_df

FRAGMENTS = [
    *"@.-_+ (é1",
    "a",
    "b.c",
    "255",
    "256",
    "001",
    "1.2.",
    "4111111111111111",
    "555 0100",
]


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(value: str) -> list[int]:
        return [int(c) for c in value if c.isdigit()]

    def is_valid_card_number(value: str) -> bool:
        luhn_terms = [
            d * (1 + i % 2) for i, d in enumerate(reversed(extract_digits(value)))
        ]
        return (
            13 <= len(luhn_terms) <= 19
            and sum(sum(divmod(d, 10)) for d in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def make_random_crf(seed: int, num_tokens: int) -> tuple[SemiCrf, Lattice]:
    rng = np.random.default_rng(seed)
    spans = np.array(
        [(a, b) for b in range(1, num_tokens + 1) for a in range(max(b - 3, 0), b)]
    )
    lattice = Lattice(num_tokens, *spans.T, rng.integers(6, size=(len(spans), 2)))
    return SemiCrf(rng.normal(size=(6, 2)), rng.normal(size=(3, 3))), lattice


def enumerate_segmentations(
    crf: SemiCrf, lattice: Lattice, start: int = 0, prev_label: int = 0
):
    """Yield ``(score, entities)`` for every labelling of the tokens from ``start`` onwards."""
    if start == lattice.tokens:
        yield crf.transitions[prev_label, 0], []
        return
    for score, rest in enumerate_segmentations(crf, lattice, start + 1):
        yield score + crf.transitions[prev_label, 0], rest
    for span in np.flatnonzero(lattice.starts == start):
        for label, span_score in enumerate(
            crf.weights[lattice.features[span]].sum(axis=0), 1
        ):
            for score, rest in enumerate_segmentations(
                crf, lattice, lattice.ends[span], label
            ):
                yield score + span_score + crf.transitions[prev_label, label], [
                    (span, label),
                    *rest,
                ]


@pytest.fixture(scope="module")
def tagger(sample_docs):
    return fit_tagger(generate_synthetic_examples(sample_docs))


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_patterns_match_reference_implementation(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_patterns_take_linear_time_on_long_runs():
    text = f"{'a' * 300_000} {'7' * 300_000}.1.1.1 a@b.c_d@e.f"
    assert [text[start:end] for _, start, end in find_pattern_spans(text)] == [
        "a@b.c",
        "_d@e.f",
    ]


@pytest.mark.parametrize("seed", range(8))
def test_decode_returns_highest_scoring_segmentation(seed):
    crf, lattice = make_random_crf(seed, 6)
    assert crf.decode(lattice) == max(enumerate_segmentations(crf, lattice))[1]


def test_gradient_matches_finite_differences_of_brute_force_loss():
    (crf, long_lattice), (_, short_lattice) = make_random_crf(0, 4), make_random_crf(
        1, 2
    )
    cases = [(long_lattice, [(1, 2), (5, 1)]), (short_lattice, [])]

    def compute_loss() -> float:
        total = 0.0
        for lattice, true_entities in cases:
            scores = {
                tuple(entities): score
                for score, entities in enumerate_segmentations(crf, lattice)
            }
            total += (
                np.logaddexp.reduce(list(scores.values()))
                - scores[tuple(true_entities)]
            )
        return total

    labels = [
        np.array([dict(t).get(i, 0) for i in range(len(x.starts))]) for x, t in cases
    ]
    gradients = crf.gradient([long_lattice, short_lattice], labels)
    base_loss = compute_loss()
    for parameters, gradient in zip(
        (crf.weights, crf.transitions), gradients, strict=True
    ):
        for index, derivative in np.ndenumerate(gradient):
            parameters[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                derivative, abs=1e-4
            )
            parameters[index] -= 1e-6


def test_tagger_is_accurate_on_unseen_examples(sample_docs, tagger):
    examples = generate_synthetic_examples(sample_docs, 1_000, seed=99).collect()
    expected = {(i, *span) for i, row in enumerate(examples) for span in row.spans}
    predicted = {
        (i, *span) for i, row in enumerate(examples) for span in tagger.tag(row.text)
    }
    assert len(predicted & expected) > 0.96 * max(len(predicted), len(expected))


def test_masks_pii_missed_by_patterns_without_false_positives(spark, tagger):
    cases = {
        "write to kim.lee [at] example [dot] org today": "write to <email> today",
        "or to josé.9@example.com, please": "or to <email>, please",
        "call (202) 555-0147 after six": "call <phone> after six",
        "from 2001:db8::8a2e:370 again": "from <ip> again",
        "then +1 (202) 555-0147 192.0.2.144 and": "then <phone> <ip> and",
        "order 1234567812345678 4111111111111111 paid": "order 1234567812345678 <card> paid",
        "version 3.11.4 of 2021-04-17 is $1,299.00": "version 3.11.4 of 2021-04-17 is $1,299.00",
        None: "",
    }
    masked_df = make_documents_df(spark, list(cases)).select("text", mask_pii(tagger))
    assert dict(masked_df.collect()) == cases


def test_detects_pii_at_end_of_long_text_with_many_numbers(tagger):
    text = " ".join(f"w{n} {n % 97}" for n in range(50_000)) + " call (202) 555-0147"
    assert tagger.spans(text) == [("phone", len(text) - 14, len(text), False)]


def test_offsets_count_code_points(spark, tagger):
    row = find_pii(
        make_documents_df(spark, ["😀é 192.0.2.1 and a@b.co"]), tagger
    ).first()
    assert [*map(tuple, row.spans)] == [("email", 17, 23, True), ("ip", 3, 12, True)]


def test_detects_no_pii_in_edge_case_documents(odd_docs):
    result = find_pii(odd_docs, fit_tagger(generate_synthetic_examples(odd_docs, 300)))
    assert collect_sorted_rows(result) == sorted(
        (row[0], []) for row in make_edge_case_rows_with_ids()
    )


def test_untrained_tagger_returns_only_pattern_spans(no_docs):
    untrained_tagger = fit_tagger(generate_synthetic_examples(no_docs))
    assert untrained_tagger.spans("(202) 555-0147 192.0.2.1") == [("ip", 15, 24, True)]
    assert collect_sorted_rows(find_pii(no_docs, untrained_tagger)) == []


def test_query_includes_all_pattern_spans_with_few_false_positives(
    spark, sample_dir, sample_docs
):
    rows = personal_data(spark, sample_dir).join(sample_docs, "doc_id").collect()
    assert len(rows) == sample_docs.count()
    for row in rows:
        spans = [":".join(map(str, span)) for span in reference_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(kind in span for span in spans)
            for kind in PII_KINDS
        )
        assert set(spans) <= set(row.spans.split(","))
    assert sum(bool(row.spans) and not reference_spans(row.text) for row in rows) <= 2
