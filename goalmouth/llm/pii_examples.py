"""Synthetic training examples for the PII tagger, for corpora without annotations.

Generated values in many formats are inserted between words sampled from the corpus, along with hard
negatives that resemble PII. All values are synthetic.
"""

import math
import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalmouth.llm.corpus import bounded_sample, documents
from goalmouth.llm.pii_patterns import PII_KINDS, extract_digits, is_card_number
from goalmouth.llm.prefix_sums import Batches

# Templates by PII kind. D stands for a digit, H for a hexadecimal digit, B for a number up to 255,
# W for a word from the corpus and T for a top-level domain.
_PII_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.DD@WD.W.T",
        "W_W+W@W-W.T",
        "W @ W.T",
        "W[at]W.T",
        "W.W(at)W(dot)T",
        "W [at] W [dot] T",
        "W.W [at] W.T",
        "WDD (at) W (dot) T",
        "W {at} W dot T",
    ),
    "ip": (
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "B.B.B[.]B",
        "20DD:HHHH:HHHH:HHH:HHHH:HH:HHHH:HHHH",
        "20DD:HHH::HHHH:HHH",
        "fe80::DHHH:HHHH:HHH:HHHH",
    ),
    "card": (
        "4DDDDDDDDDDDDDDD",
        "3DDDDDDDDDDDDDD",
        "5DDD DDDD DDDD DDDD",
        "4DDD-DDDD-DDDD-DDDD",
        "4DDD.DDDD.DDDD.DDDD",
        "3DDD DDDDDD DDDDD",
    ),
    "phone": (
        "+1 (DDD) DDD-DDDD",
        "+DD DD DDDD DDDD",
        "+DD D DD DD DD DD",
        "+DD-DDD-DDDDDDD",
        "+DDDDDDDDDDD",
        "(DDD) DDD-DDDD",
        "DDD-DDD-DDDD",
        "DDD.DDD.DDDD",
        "0DD DDDD DDDD",
        "0D DD DD DD DD",
        "0DDD/DDDDDDD",
        "00DD DDD DDDDDDD",
    ),
}
# Order numbers, dates, times, amounts, versions, checksums, handles and lists, in the same syntax.
_HARD_NEGATIVE_TEMPLATES = (
    "DDDDDDDDDDDDDDDD",
    "DDDDDDDDDDDDDDD",
    "DDDD DDDD DDDD DDDD",
    "DDDD-DDDD-DDDD-DDDD",
    "DDDDDDDDDD",
    "DDDDDD",
    "DDD",
    "978-D-DDDD-DDDD-D",
    "20DD-0D-1D",
    "1D.0D.19DD",
    "0D/1D/20DD",
    "19DD-20DD",
    "(19DD)",
    "1D:3D:4D",
    "20DD-0D-2D 1D:2D",
    "$D,DDD.DD",
    "DD DDD DDD",
    "DDD.DDD.DDD",
    "DD.DDDD, -DD.DDDD",
    "D.DD.D",
    "D.D.D.D.D",
    "9DD.B.7DD.B",
    '"HHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHHH"',
    "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
    "@W",
    "DD @ D.DD",
    "DD DD DD DD DD DD",
    "DDD DDD DDD DDDD DDDD",
    "D, DD, DDD, DDDD",
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es", "co.uk")
_VALUE_SUFFIXES = ("", "", "", "", ".", ",", ";", "!!", "?", ")", " |", "***", "\n")
_WORD = re.compile(r"[^\W\d_]{2,12}")

_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_EXAMPLE_ARROW_SCHEMA = pa.schema(
    {"text": pa.string(), "spans": pa.list_(_SPAN_ARROW_TYPE)}
)


def generate_synthetic_examples(
    docs: DataFrame, count: int = 2_000, seed: int = 0
) -> DataFrame:
    """Generate about ``count`` rows of ``text`` and labelled ``spans`` from up to ``count`` docs."""
    docs = documents(docs, readable=True)
    sampled_ids = bounded_sample(
        docs.select("doc_id"), "doc_id", count, seed
    ).distinct()
    examples_per_doc = math.ceil(count / max(sampled_ids.count(), 1))

    def generate_batches(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in batch.to_pylist()):
            rng = Random(f"{seed} {row['doc_id']}")
            words = _WORD.findall(row["text"]) or ["name"]
            examples = [_generate_example(words, rng) for _ in range(examples_per_doc)]
            yield pa.RecordBatch.from_pylist(examples, _EXAMPLE_ARROW_SCHEMA)

    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    return docs.join(F.broadcast(sampled_ids), "doc_id").mapInArrow(
        generate_batches, schema
    )


def _generate_example(words: list[str], rng: Random) -> dict:
    def generate_filler() -> str:
        sampled_words = rng.choices(words, k=rng.choice((0, 1, 2, 3, 3)))
        return "".join(
            word + rng.choice(("", "", "", ",", ".", ":")) + " "
            for word in sampled_words
        )

    text, spans = generate_filler(), []
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice((*PII_KINDS, None, None, None))
        value = _value(kind, words, rng)
        if kind:
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        text += f"{value}{rng.choice(_VALUE_SUFFIXES)} {generate_filler()}"
    return {"text": text.rstrip(), "spans": spans}


def _value(kind: str | None, words: list[str], rng: Random) -> str:
    """Generate a value of ``kind``, or a hard negative for None. Only cards pass the Luhn check."""
    placeholders = {
        "D": range(10),
        "H": "0123456789abcdef",
        "B": range(256),
        "W": words,
        "T": _TOP_LEVEL_DOMAINS,
    }
    template = rng.choice(_PII_TEMPLATES.get(kind, _HARD_NEGATIVE_TEMPLATES))
    while True:
        value = "".join(
            str(rng.choice(placeholders.get(symbol, symbol))) for symbol in template
        )
        if is_card_number(extract_digits(value)) == (kind == "card"):
            return value
