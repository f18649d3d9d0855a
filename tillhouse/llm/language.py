"""Word-based language identification with character n-gram backoff (Jauhiainen et al., "HeLI", 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary
word gets the mean score of its 5-grams that are in the model. If there are none, scoring backs off to
4-grams, and so on down to unigrams. Each text is assigned the language with the highest mean word score.

Words are lower-cased runs of letters and combining marks. They are counted over all training documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    counts_to_parent_indices,
    concat_ranges,
    readable,
    iter_slice_bounds,
    make_struct_array,
    text_udf,
    get_utf8_buffers,
    expand_struct,
)
from tillhouse.llm.hashing import build_translation_table, hash_spans
from tillhouse.operators.joins import lookup_join
from tillhouse.shipping import ship_library
from tillhouse.storage.scratch import materialize

UNDETERMINED = "und"
# Table lookup order: whole words first, then n-grams from longest to shortest.
_WHOLE_WORD = 0
_BACKOFF = (_WHOLE_WORD, 5, 4, 3, 2, 1)
# A model with this many entries takes about 300 MB.
MAX_MODEL_ENTRIES = 20_000_000
_SLICE_BYTES = 3 << 20
_ASCII_NON_LETTERS = build_translation_table(
    "".join(character for character in map(chr, range(128)) if not character.isalpha())
)


@dataclass(frozen=True)
class _NgramTable:
    """Lookup table sorted by `hashes`. A gain is an entry's log frequency in a language minus that of an unseen entry."""

    hashes: np.ndarray
    languages: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: `languages` in descending order of training word count, and one table per backoff level."""

    languages: list[str]
    tables: dict[int, _NgramTable]

    def identify(self, texts: pa.Array) -> pa.Array:
        """Return `lang_pred` and `score` for each text."""
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if not self.languages:
            return make_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        text_indices, words = _words(texts)
        words = words.dictionary_encode()
        word_indices = words.indices.to_numpy().astype(np.intp)
        score_sums = np.array(
            [
                np.bincount(text_indices, scores[word_indices], len(texts))
                for scores in self.word_scores(words.dictionary)
            ]
        )
        likelihoods = np.exp(
            score_sums / np.maximum(np.bincount(text_indices, minlength=len(texts)), 1)
        )
        predictions = np.where(
            has_letters, score_sums.argmax(axis=0), len(self.languages)
        )
        return make_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(predictions),
            score=has_letters * likelihoods.max(axis=0) / likelihoods.sum(axis=0),
        )

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a (languages, words) matrix of mean gains from each word's first matching table, or 0 if none matches."""
        scores = np.zeros((len(self.languages), len(words)))
        pending = np.arange(len(words))
        for size, table in self.tables.items():
            word_indices, hashes = _extract_features(words.take(pending), size)
            # Look up the hashes in ascending order for better cache locality.
            order = np.argsort(hashes)
            word_indices = word_indices[order]
            hashes = hashes[order]
            match_starts = table.hashes.searchsorted(hashes, "left")
            match_counts = table.hashes.searchsorted(hashes, "right") - match_starts
            hits_per_word = np.bincount(
                word_indices[match_counts > 0], minlength=len(pending)
            )
            entry_indices = concat_ranges(match_starts, match_counts)
            word_indices = np.repeat(word_indices, match_counts)
            flat_indices = (
                table.languages[entry_indices].astype(np.intp) * len(words)
                + pending[word_indices]
            )
            np.add.at(
                scores.reshape(-1),
                flat_indices,
                table.gains[entry_indices] / hits_per_word[word_indices],
            )
            pending = pending[hits_per_word == 0]
        return scores


def train_language_model(
    documents: DataFrame, min_share: float = 5e-6
) -> LanguageModel:
    """Train a model from the word and n-gram counts in the `text` of every row with a non-null `lang`.

    A feature is kept for a language if it makes up at least `min_share` of that language's words, or of its
    n-grams of the same length. Each table thus has at most `1 / min_share` entries per language, regardless of
    corpus size, and rarer words back off to n-grams. Unseen entries get a frequency of `min_share / 10`.
    """
    ship_library(documents.sparkSession)
    labelled = documents.select(
        F.col("lang").cast("string"), readable("text").alias("text")
    ).dropna()
    word_counts = labelled.mapInArrow(
        _count_words, "lang string, word string, count long"
    )
    word_counts = word_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    feature_counts = word_counts.mapInArrow(
        _count_features, "lang string, size int, hash long, count long"
    )
    feature_counts = materialize(
        feature_counts.groupBy("lang", "size", "hash").agg(
            F.sum("count").alias("count")
        )
    )
    totals = materialize(
        feature_counts.groupBy("lang", "size").agg(F.sum("count").alias("total"))
    )
    vocabulary = lookup_join(feature_counts, totals, ["lang", "size"]).filter(
        F.col("count") >= min_share * F.col("total")
    )
    if (num_entries := vocabulary.count()) > MAX_MODEL_ENTRIES:
        raise ValueError(
            f"A model of {num_entries} entries is too large to broadcast; raise min_share"
        )

    ranking = totals.filter(F.col("size") == _WHOLE_WORD).orderBy(
        F.desc("total"), "lang"
    )
    languages = [row.lang for row in ranking.collect()]
    vocabulary = vocabulary.select(
        "size",
        "hash",
        (F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1)
        .cast("int")
        .alias("language"),
        (F.ln(F.col("count") / F.col("total")) - math.log(min_share / 10))
        .cast("float")
        .alias("gain"),
    ).toArrow()
    return LanguageModel(
        languages,
        {
            size: _table(vocabulary.filter(pc.field("size") == size))
            for size in _BACKOFF
        },
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, the predicted language's normalised per-word likelihood from 0 to 1.

    Texts that are null or have no letters get `und` with score 0, as do all texts if the model is
    empty. Ties go to the language with more training words. The result depends only on `text`, so
    duplicate rows get the same prediction. Existing `lang_pred` and `score` columns are replaced.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    identify_udf = text_udf(
        lambda texts: broadcast_model.value.identify(texts),
        "lang_pred string, score double",
        _SLICE_BYTES,
    )
    return expand_struct(documents, identify_udf(F.col("text")))


def _words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize `texts` and return parallel arrays of text indices and words."""
    data, offsets = get_utf8_buffers(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM]", " ")
    )
    buffers = pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(
        data.translate(_ASCII_NON_LETTERS)
    )
    word_lists = pc.ascii_split_whitespace(
        pa.StringArray.from_buffers(len(texts), *buffers)
    )
    is_nonempty = pc.not_equal(word_lists.flatten(), "")
    return pc.list_parent_indices(word_lists).filter(
        is_nonempty
    ).to_numpy(), word_lists.flatten().filter(is_nonempty)


def _extract_features(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each whole word or n-gram. For n >= 2, words are space-padded on both sides."""
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise("", words, "", " ") if size > 1 else words
    )
    if size == _WHOLE_WORD:
        return np.arange(len(words)), hash_spans(
            data, offsets[:-1], np.diff(offsets)
        ).view(np.int64)
    char_offsets = np.append(
        np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data)
    )
    word_starts = char_offsets.searchsorted(offsets)
    ngram_counts = np.maximum(np.diff(word_starts) - size + 1, 0)
    ngram_starts = concat_ranges(word_starts[:-1], ngram_counts)
    starts = char_offsets[ngram_starts]
    ends = char_offsets[ngram_starts + size]
    return counts_to_parent_indices(ngram_counts), hash_spans(
        data, starts, ends - starts
    ).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _split_by_language(batches):
        texts = rows["text"].cast(pa.string())
        for start, end in iter_slice_bounds(texts, _SLICE_BYTES):
            words, counts = _words(texts[start:end])[1].value_counts().flatten()
            yield pa.record_batch(
                {"lang": pa.repeat(lang, len(words)), "word": words, "count": counts}
            )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, rows in _split_by_language(batches):
        for size in _BACKOFF:
            word_indices, hashes = _extract_features(
                rows["word"].cast(pa.string()), size
            )
            hashes = pa.array(hashes).dictionary_encode()
            counts = np.zeros(len(hashes.dictionary), np.int64)
            np.add.at(
                counts,
                hashes.indices.to_numpy(),
                rows["count"].to_numpy()[word_indices],
            )
            constant_cols = {
                "lang": pa.repeat(lang, len(counts)),
                "size": np.full(len(counts), size, np.int32),
            }
            yield pa.record_batch(
                {**constant_cols, "hash": hashes.dictionary, "count": counts}
            )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _table(entries: pa.Table) -> _NgramTable:
    entries = entries.sort_by([("hash", "ascending"), ("language", "ascending")])
    return _NgramTable(
        *(entries[name].to_numpy() for name in ("hash", "language", "gain"))
    )
