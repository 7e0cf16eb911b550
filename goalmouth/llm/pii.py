"""PII detection and masking for email addresses, IP addresses, card numbers and phone numbers.

Regexes match the standard formats. A semi-Markov CRF adds what they miss: obfuscated addresses,
national phone formats, IPv6, and values that a greedy regex merges with the following number.

An entity has a bounded length, is numeric or contains an at sign, and never crosses a line break
or a gap between words. All other text can therefore be ruled out, and the tagger decodes each
remaining candidate region independently.
"""

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmouth.llm.corpus import bounded_sample, documents, valid_utf8_text
from goalmouth.llm.pii_patterns import (
    PII_KINDS,
    Span,
    extract_digits,
    is_card_number,
    is_ipv4,
    find_pattern_spans,
)
from goalmouth.llm.semi_crf import OUTSIDE_LABEL, Lattice, SemiCrf
from goalmouth.sources.scratch import materialize

MAX_SPAN_TOKENS = 20
MAX_SPAN_CHARS = 80

_MIN_SPAN_CHARS = 6
_UNKNOWN_FEATURE = 0

_AT_PATTERN = r"@|[\[({][aA][tT][\])}]"
_AT_SIGN = re.compile(rf" ?(?:{_AT_PATTERN}) ?")
_DOT = re.compile(r" ?[\[({](?:dot|\.)[\])}] ?| dot ", re.IGNORECASE)
_PII_HINT = re.compile(rf"[0-9]+|{_AT_PATTERN}")
_TOKEN = re.compile(r"[^\W_]+|\S")
# 4 to 19 digits with optional separators, or colon-separated hexadecimal groups.
_NUMBER = re.compile(r"(?:\W*[0-9]){4,19}|[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{0,4}){2,7}")
_ADDRESS = re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}")
_ALPHANUMERIC = re.compile(r"[^\W_]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile(r"\d")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PiiTagger:
    """A trained semi-Markov CRF (``field``) and its feature name-to-id mapping (``numbers``)."""

    field: SemiCrf
    numbers: dict[str, int]

    def tag(self, text: str) -> Iterator[Span]:
        """Yield the entity spans in the highest-scoring segmentation of the text."""
        for lattice, offsets in _build_lattices(
            text, lambda f: self.numbers.get(f, _UNKNOWN_FEATURE)
        ):
            for span_idx, label in self.field.decode(lattice):
                yield PII_KINDS[label - 1], *offsets[span_idx].tolist()

    def spans(self, text: str) -> list[tuple[str, int, int, bool]]:
        """Return regex matches and CRF spans they don't fully cover, sorted by kind and start."""
        detected = [(*span, True) for span in find_pattern_spans(text)]
        covered = np.zeros(len(text), bool)
        for _, start, end, _ in detected:
            covered[start:end] = True
        detected += [
            (*span, False)
            for span in self.tag(text)
            if not covered[slice(*span[1:])].all()
        ]
        return sorted(detected, key=lambda span: (PII_KINDS.index(span[0]), *span[1:]))


def fit_tagger(
    examples: DataFrame, max_examples: int = 4_000, epochs: int = 4, seed: int = 0
) -> PiiTagger:
    """Train a tagger on at most ``max_examples`` rows of short ``text`` with labelled ``spans``.

    Spans have ``kind``, ``start`` and ``end``. A tagger trained on no examples adds nothing to the
    regex matches.
    """
    feature_ids = {"": _UNKNOWN_FEATURE}
    lattices = []
    labels = []
    examples = materialize(examples.select(valid_utf8_text().alias("text"), "spans"))
    for text, spans in bounded_sample(examples, "text", max_examples, seed).collect():
        span_labels = {
            (span.start, span.end): PII_KINDS.index(span.kind) + 1
            for span in spans or ()
        }
        for lattice, offsets in _build_lattices(
            text, lambda f: feature_ids.setdefault(f, len(feature_ids))
        ):
            lattices.append(lattice)
            labels.append(
                np.array(
                    [
                        span_labels.get(tuple(bounds), OUTSIDE_LABEL)
                        for bounds in offsets.tolist()
                    ]
                )
            )
    return PiiTagger(
        SemiCrf.fit(lattices, labels, (len(feature_ids), len(PII_KINDS)), epochs, seed),
        feature_ids,
    )


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``by_pattern``).

    Offsets are in code points and end-exclusive. Spans are sorted by kind, then start, and may
    overlap. Null or empty text has no spans, and duplicate rows each get the same result.
    """

    @F.arrow_udf(_SPANS_SCHEMA)
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(_tag_texts(texts, tagger)), pa.list_(_SPAN_ARROW_TYPE))

    return documents(docs).select(
        "doc_id", detect_spans(valid_utf8_text()).alias("spans")
    )


def mask_pii(tagger: PiiTagger, text_col: str = "text") -> Column:
    """Replace each group of overlapping PII spans with its first span's kind, such as ``<ip>``."""

    def mask_text(text: str, spans: list[tuple]) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    @F.arrow_udf("string")
    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(mask_text, texts.to_pylist(), _tag_texts(texts, tagger)), pa.string()
        )

    return mask_batch(valid_utf8_text(text_col))


def _tag_texts(texts: pa.Array, tagger: PiiTagger) -> Iterator[list[tuple]]:
    hint_mask = pc.match_substring_regex(texts, _PII_HINT.pattern).to_pylist()
    for text, has_hint in zip(texts, hint_mask, strict=True):
        yield tagger.spans(text.as_py()) if has_hint else []


def _build_lattices(
    text: str, get_feature_id: Callable[[str], int]
) -> Iterator[tuple[Lattice, np.ndarray]]:
    """Yield a lattice and its spans' character offsets for each region with candidate spans."""
    for tokens in _find_candidate_regions(text):
        spans = np.fromiter(_find_candidate_spans(text, tokens), (np.int32, 4))
        if len(spans):
            feature_names = (
                name
                for span in spans
                for name in _extract_span_features(text, *span[2:].tolist())
            )
            features = np.fromiter(
                map(get_feature_id, feature_names), np.int32
            ).reshape(len(spans), -1)
            yield Lattice(len(tokens), spans[:, 0], spans[:, 1], features), spans[:, 2:]


def _find_candidate_regions(text: str) -> Iterator[list[re.Match]]:
    """Yield the token runs within ``MAX_SPAN_CHARS`` of a PII hint, split at entity boundaries."""
    windows = []
    for hint in _PII_HINT.finditer(text):
        start, end = max(hint.start() - MAX_SPAN_CHARS, 0), hint.end() + MAX_SPAN_CHARS
        if windows and start <= windows[-1][1]:
            start = windows.pop()[0]
        windows.append((start, end))
    for window in windows:
        tokens = list(_TOKEN.finditer(text, *window))
        boundaries = [
            i
            for i, pair in enumerate(pairwise(tokens), 1)
            if _is_entity_boundary(text, *pair)
        ]
        yield from (
            tokens[start:end] for start, end in pairwise([0, *boundaries, len(tokens)])
        )


def _is_entity_boundary(text: str, left: re.Match, right: re.Match) -> bool:
    """Return whether two adjacent tokens can never belong to the same entity."""
    combined = left[0] + right[0]
    is_word_gap = (
        combined.isalnum()
        and not combined.isdigit()
        and "dot" not in (left[0], right[0])
    )
    return is_word_gap or "\n" in text[left.end() : right.start()]


def _find_candidate_spans(
    text: str, tokens: list[re.Match]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the token offsets and character offsets of each candidate entity span."""
    if not _PII_HINT.search(text, tokens[0].start(), tokens[-1].end()):
        return
    for end_idx, last in enumerate(tokens, 1):
        for start_idx in range(
            max(end_idx - MAX_SPAN_TOKENS, 0), end_idx if last[0].isalnum() else 0
        ):
            first = tokens[start_idx]
            start, end = first.start(), last.end()
            if (
                (first[0].isalnum() or first[0] in "+(")
                and _MIN_SPAN_CHARS <= end - start <= MAX_SPAN_CHARS
                and (
                    _NUMBER.fullmatch(text, start, end)
                    or _AT_SIGN.search(text, start, end)
                )
            ):
                yield start_idx, end_idx, start, end


def _extract_span_features(text: str, start: int, end: int) -> tuple[str, ...]:
    """Return span-level features for shape, validity and surrounding context."""
    span = text[start:end]
    normalised = _DOT.sub(".", _AT_SIGN.sub("@", span))
    shape = _word_shape(normalised)
    digits = extract_digits(span)
    is_numeric = "a" not in shape
    symbols = "".join(sorted(set(shape)))
    before = _word_shape(text[max(start - 2, 0) : start])
    after = _word_shape(text[end : end + 2])
    checks = {
        "email": _ADDRESS.fullmatch(normalised),
        "ip": is_ipv4(normalised) or _is_ipv6(span),
        "card": is_numeric and is_card_number(digits),
    }
    valid_kinds = [kind for kind, passed in checks.items() if passed]
    has_continuation = _DOT.match(text, end) or _AT_SIGN.match(text, end)
    return (
        "any",
        f"shape {shape}",
        f"outline {_ALPHANUMERIC.sub('w', normalised)} {is_numeric}",
        f"symbols {symbols}",
        f"digits {min(len(digits), 20)} {is_numeric}",
        f"spaces {min(normalised.count(' '), 5)} {is_numeric}",
        f"opening {span[0] if span[0] in '+(0' else shape[0]} {shape if is_numeric else ''}",
        f"valid {valid_kinds}",
        f"valid form {valid_kinds} {shape if is_numeric else symbols}",
        f"before {before}",
        f"after {after} {bool(has_continuation)}",
        f"touches {bool(before[-1:].strip())} {after[-1:].isalnum() and not after[0].isspace()}",
    )


def _word_shape(text: str) -> str:
    return _DIGIT.sub("9", _LETTERS.sub("a", text))


def _is_ipv6(text: str) -> bool:
    try:
        return ":" in text and bool(ipaddress.IPv6Address(text))
    except ValueError:
        return False
