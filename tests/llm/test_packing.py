"""Tests that packed sequences contain exactly the tokenizer's token IDs, without gaps."""

import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from goalmouth.llm.packing import assemble_sequences, pack_documents
from goalmouth.llm.queries import packed_pieces
from goalmouth.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpora import make_edge_case_rows_with_ids, make_documents_df

FRAGMENTS = [
    *" \n\ta1.,'àé \u0085 \x00\x1c中😀",
    " ",
    "  ",
    "'s",
    "<|endoftext|>",
    " the",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = read_tokenizer(
        str(Path(os.environ["TOKENIZER_DIR"], request.param))
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6)
)
def test_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[offsets[i] : offsets[i + 1]].tolist() for i in range(len(texts))
    ] == expected


def test_packing_round_trips_edge_case_documents(odd_docs, ids_of):
    sequences = sorted(
        assemble_sequences(pack_documents(odd_docs, None, 64), 64, -1).collect()
    )
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert all(-1 not in row.input_ids for row in sequences[:-1])

    unpacked = []
    for row in sequences:
        assert len(row.input_ids) == 64
        for offset, length, doc_id, start in row.boundaries:
            unpacked += [] if start else [[doc_id]]
            assert (unpacked[-1][0], len(unpacked[-1]) - 1) == (doc_id, start)
            unpacked[-1] += row.input_ids[offset : offset + length]
    expected = [
        (doc_id, *ids_of(text)) for doc_id, text, *_ in make_edge_case_rows_with_ids()
    ]
    assert Counter(map(tuple, unpacked)) == Counter(expected)


def test_document_ending_on_sequence_boundary_emits_no_empty_piece(spark):
    pieces = pack_documents(
        make_documents_df(spark, ["a b c"] * 2), sequence_length=4
    ).collect()
    assert sorted((row.sequence_id, row.offset, row.length) for row in pieces) == [
        (0, 0, 4),
        (1, 0, 4),
    ]


def test_empty_input_returns_no_rows(no_docs):
    assert assemble_sequences(pack_documents(no_docs)).collect() == []


def test_query_packs_every_token_exactly_once(spark, sample_dir, sample_docs, ids_of):
    token_ids = {
        row.doc_id: np.array(ids_of(row.text), "<u4") for row in sample_docs.collect()
    }
    position, packed_counts = 0, Counter()
    for row in (
        packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    ):
        assert divmod(position, 1024) == (row.sequence_id, row.offset)
        assert 0 < row.length <= 1024 - row.offset
        assert (row.start, row.doc_tokens) == (
            packed_counts[row.doc_id],
            len(token_ids[row.doc_id]),
        )
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        position += row.length
        packed_counts[row.doc_id] += row.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
