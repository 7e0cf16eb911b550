"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements the method of Jauhiainen et al. (2016). A word in any language's vocabulary is scored by
its log frequency in each language. An out-of-vocabulary word is scored by the mean over its longest
in-vocabulary n-grams. A language is penalized for each feature it lacks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goalmouth.llm.arrays import (
    to_binary_array,
    dictionary_encode_lists,
    expand_counts,
    counts_to_offsets,
    concat_ranges,
    to_byte_buffers,
    slice_by_bytes,
)
from goalmouth.llm.corpus import documents, valid_utf8_text
from goalmouth.llm.prefix_sums import Batches
from goalmouth.sources.scratch import materialize

UNDETERMINED = "und"

# A feature's order is its n-gram length, or this sentinel for a whole word.
_WORD_ORDER = 0
# Longer words are learned and scored by their n-grams, which bounds the size of a feature.
_MAX_WORD_LENGTH = 100
_WORD_SEPARATOR_PATTERN = r"[^\pL\pM]+"
_COUNT_SLICE_BYTES = 8 << 20


@dataclass(frozen=True)
class LanguageModel:
    """The feature vocabulary for each order, and the feature ids and gains for each language.

    Feature ids are unique across orders. A gain is the log ratio of a feature's frequency to the
    assumed frequency of an unseen feature, so omitting a feature applies the penalty implicitly.
    """

    features: list[pa.Array]
    gains: dict[str, tuple[np.ndarray, np.ndarray]]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``lang_pred`` and ``score`` of each text."""
        text_idx, word_idx, words = _words(texts)
        parent_idx, feature_ids, weights = self._evidence(words)
        text_scores = np.zeros((max(len(self.gains), 1), len(texts)))
        for lang_idx, (known_ids, gains) in enumerate(self.gains.values()):
            feature_scores = np.bincount(known_ids, gains, sum(map(len, self.features)))
            word_scores = np.bincount(
                parent_idx, weights * feature_scores[feature_ids], len(words)
            )
            text_scores[lang_idx] = np.bincount(
                text_idx, word_scores[word_idx], len(texts)
            )

        word_counts = np.bincount(text_idx, minlength=len(texts))
        has_features = np.bincount(parent_idx, minlength=len(words)) > 0
        coverage = np.bincount(
            text_idx, has_features[word_idx], len(texts)
        ) / np.maximum(word_counts, 1)
        posterior = 1 / np.exp(text_scores - text_scores.max(axis=0)).sum(axis=0)
        best_idx = np.where(
            word_counts > 0, text_scores.argmax(axis=0), len(self.gains)
        )
        labels = pa.array([*self.gains, UNDETERMINED]).take(best_idx)
        return pa.StructArray.from_arrays(
            [labels, posterior * coverage], ["lang_pred", "score"]
        )

    def _evidence(self, words: pa.Array) -> tuple[np.ndarray, ...]:
        """Return parallel arrays of word index, feature id and weight in the word's score."""
        order_offsets = counts_to_offsets([*map(len, self.features)])
        unscored, matches = np.arange(len(words)), []
        for order in (_WORD_ORDER, *range(len(self.features) - 1, 0, -1)):
            word_idx, features = _extract_features(words.take(unscored), order)
            vocab_idx = (
                pc.index_in(features, self.features[order]).fill_null(-1).to_numpy()
            )
            word_idx = word_idx[vocab_idx >= 0]
            vocab_idx = vocab_idx[vocab_idx >= 0]
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            matches.append(
                (
                    unscored[word_idx],
                    order_offsets[order] + vocab_idx,
                    1 / match_counts[word_idx],
                )
            )
            unscored = unscored[match_counts == 0]
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


def fit_language_model(
    docs: DataFrame,
    max_ngram_length: int = 5,
    max_features: int = 20_000,
    max_languages: int = 250,
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of documents with a non-null ``lang``.

    Each language keeps up to ``max_features`` of its most frequent words, and as many n-grams of
    each length; features with equal counts are kept or dropped together. Raises ``ValueError`` if
    there are more than ``max_languages`` languages. These two limits bound the size of the model,
    which is sent to every task.
    """
    labelled = documents(docs, F.col("lang").cast("string"), readable=True).dropna(
        subset="lang"
    )
    language_rows = (
        labelled.select("lang").distinct().limit(max_languages + 1).collect()
    )
    if len(language_rows) > max_languages:
        raise ValueError(
            f"the documents are labelled with more than {max_languages} languages"
        )

    def add_ngrams(batches: Batches) -> Batches:
        for batch in batches:
            for order in range(max_ngram_length + 1):
                word_idx, batch_features = _extract_features(batch["feature"], order)
                counts = batch["count"].take(word_idx)
                yield from _sum_counts(
                    batch["lang"].take(word_idx), order, batch_features, counts
                )

    schema = "lang string, order long, feature string, count long"
    group_keys = ["lang", "order", "feature"]
    total_count = F.sum("count").alias("count")
    word_counts = (
        labelled.mapInArrow(_count_words, schema).groupBy(group_keys).agg(total_count)
    )
    features = word_counts.mapInArrow(add_ngrams, schema).filter(
        F.length("feature") <= _MAX_WORD_LENGTH
    )
    counts = materialize(features.groupBy(group_keys).agg(total_count))
    # Derive frequency thresholds from a histogram of the counts to avoid sorting the features.
    running_total = "sum(features) OVER (PARTITION BY lang, order ORDER BY count DESC)"
    thresholds = (
        counts.groupBy("lang", "order", "count")
        .agg(F.count("*").alias("features"))
        .withColumn("fits", F.expr(running_total) <= max_features)
        .groupBy("lang", "order")
        .agg(
            F.expr("min(if(fits, count, NULL)) least"),
            F.expr("sum(count * features) total"),
        )
    )
    top_features = counts.join(F.broadcast(thresholds), ["lang", "order"]).filter(
        "count >= least"
    )
    table = top_features.select(
        *group_keys, F.expr("ln(count / total) AS log_frequency")
    ).toArrow()
    return _build_model(
        table, sorted(row.lang for row in language_rows), max_ngram_length
    )


def _build_model(
    table: pa.Table, languages: list[str], max_ngram_length: int
) -> LanguageModel:
    table = table.sort_by(
        [(name, "ascending") for name in ("order", "feature", "lang")]
    )
    orders = table["order"].to_numpy()
    gains = table["log_frequency"].to_numpy().copy()
    features = []
    feature_ids = np.empty(len(table), np.int64)
    for order in range(max_ngram_length + 1):
        mask = orders == order
        encoded = table["feature"].filter(mask).combine_chunks().dictionary_encode()
        feature_ids[mask] = sum(map(len, features)) + encoded.indices.to_numpy()
        features.append(encoded.dictionary)
        # Assume an unseen feature is ten times rarer than the rarest known one.
        gains[mask] -= gains[mask].min(initial=0) - np.log(10)
    lang_idx = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    gains_by_language = {
        name: (feature_ids[lang_idx == i], gains[lang_idx == i])
        for i, name in enumerate(languages)
    }
    return LanguageModel(features, gains_by_language)


def predict_language(model: LanguageModel, text_col: str = "text") -> Column:
    """Return a struct of the most likely language, ``lang_pred``, and a ``score`` from 0 to 1.

    The score is that language's posterior probability times the fraction of words with at least one
    known feature. Ties are broken by language name. Texts that are null or have no letters get
    ``und`` with score 0, as do all texts if the model has no languages.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(chunk) for chunk in slice_by_bytes(texts)]
        )

    return predict(valid_utf8_text(text_col))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and ``score``; see :func:`predict_language`."""
    predictions = documents(docs).select(
        "doc_id", predict_language(model).alias("language")
    )
    return predictions.select("doc_id", "language.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows with a language score of at least ``min_score``, keeping all columns.

    A model with no languages cannot score texts, so it drops only those that have no letters.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    if not model.gains:
        return docs.filter(valid_utf8_text().rlike(r"\p{L}"))
    return docs.filter(predict_language(model)["score"] >= min_score)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Tokenize texts into lowercase words.

    Returns the text index and vocabulary index of each occurrence, and the vocabulary. Splitting on
    whitespace is cheap, so it runs first and the regexes only run on the distinct tokens.
    """
    tokens_per_text, token_idx, tokens = dictionary_encode_lists(
        pc.ascii_split_whitespace(texts)
    )
    subtokens = pc.split_pattern_regex(pc.utf8_lower(tokens), _WORD_SEPARATOR_PATTERN)
    is_word = pc.match_substring_regex(subtokens.flatten(), r"\pL")
    words = subtokens.flatten().filter(is_word).dictionary_encode()
    parent_idx = pc.list_parent_indices(subtokens).filter(is_word).to_numpy()
    counts = np.bincount(parent_idx, minlength=len(tokens))
    text_idx = np.repeat(
        np.repeat(np.arange(len(texts)), tokens_per_text), counts[token_idx]
    )
    word_idx = words.indices.to_numpy()[
        concat_ranges(counts_to_offsets(counts)[token_idx], counts[token_idx])
    ]
    return text_idx, word_idx, words.dictionary


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of word indices and features of the given order.

    For bigrams and above, words are padded with spaces to mark their boundaries.
    """
    if order == _WORD_ORDER:
        return np.arange(len(words)), words
    if order > 1:
        words = pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    data, offsets = to_byte_buffers(words)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    first_char = np.searchsorted(char_offsets, offsets)
    word_idx, ngram_idx = expand_counts(np.maximum(np.diff(first_char) - order + 1, 0))
    starts = char_offsets[first_char[word_idx] + ngram_idx]
    sizes = char_offsets[first_char[word_idx] + ngram_idx + order] - starts
    return word_idx, to_binary_array(
        data[concat_ranges(starts, sizes)], counts_to_offsets(sizes)
    ).cast(pa.string())


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_bytes(texts, _COUNT_SLICE_BYTES):
                _, word_idx, words = _words(chunk)
                counts = np.bincount(word_idx, minlength=len(words))
                yield _build_counts_batch(
                    pa.repeat(language, len(words)), _WORD_ORDER, words, counts
                )


def _sum_counts(
    languages: pa.Array, order: int, features: pa.Array, counts: pa.Array
) -> Iterator[pa.RecordBatch]:
    table = pa.table({"lang": languages, "feature": features, "count": counts})
    sums = table.group_by(["lang", "feature"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    for batch in sums.to_batches():
        yield _build_counts_batch(
            batch["lang"], order, batch["feature"], batch["count_sum"]
        )


def _build_counts_batch(
    languages: pa.Array, order: int, features: pa.Array, counts: pa.Array | np.ndarray
) -> pa.RecordBatch:
    orders = pa.repeat(order, len(features))
    return pa.record_batch(
        {"lang": languages, "order": orders, "feature": features, "count": counts}
    )
