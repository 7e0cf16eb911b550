"""Encode texts as token ids with a pretrained tokenizer in the ``tokenizers`` JSON format."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from goalmouth.llm.arrays import to_binary_array, counts_to_offsets, to_byte_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_WORDS_PER_CALL = 500
_MAX_CACHE_BYTES = 16 << 20


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``path``, or the default file in ``TOKENIZER_DIR``."""
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return tokenizer_path.read_text(encoding="utf-8")


class Encoder:
    """Produces the same ids as the tokenizer, without added special tokens, truncation or padding.

    A byte-level tokenizer never merges across word boundaries, so in that case each distinct word
    is encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._definition = definition
        self._token_bytes = (
            _token_bytes(config) if _preserves_word_boundaries(config) else None
        )
        self._words = self._word_ids = pa.array([], pa.binary())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets delimiting each text."""
        if self._token_bytes is None:
            return self._encode_each(texts)
        data, bounds = to_byte_buffers(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, offsets = to_byte_buffers(
            self._recall(words.dictionary).take(words.indices)
        )
        return ids.view("<u4"), offsets[np.searchsorted(word_offsets, bounds)] // 4

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding only the cache misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._words = self._word_ids = pa.array([], pa.binary())
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._word_ids = pa.concat_arrays([self._word_ids, self._encode_words(misses)])
        return self._word_ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as a binary value.

        Words are concatenated into one tokenizer call wherever that does not change their tokens.
        """
        data, bounds = to_byte_buffers(words)
        is_split = ~_find_word_boundaries(data)[bounds]
        is_split[::_WORDS_PER_CALL] = True
        ids, _ = self._encode_each(
            to_binary_array(data, bounds[is_split]).cast(pa.string())
        )
        return to_binary_array(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), bounds)
        )

    def _encode_each(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encoded = [
            np.array(encode([text], add_special_tokens=False)[0].ids, "<u4")
            for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, "<u4"), *encoded]), counts_to_offsets(
            [*map(len, encoded)]
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a byte-level tokenizer is guaranteed to start a token.

    A token starts at a space or line feed after a non-whitespace character (visible ASCII, or a
    two-byte character from U+00C0 up), and at a comma or full stop after a lowercase ASCII letter.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_lowercase = (before >= ord("a")) & (before <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_lowercase & ((after == ord(",")) | (after == ord(".")))
    return is_boundary


def _preserves_word_boundaries(config: dict) -> bool:
    """Check that tokens reproduce the input bytes exactly and never cross a word boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(name) for name in unsupported_options)
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(
            set(" \n,.") & set(token["content"]) or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return the byte length of each token of a byte-level tokenizer, indexed by token id."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    return np.bincount(list(sizes), list(sizes.values())).astype(np.int64)
