"""Multi-label toxicity scoring with a classifier chain (Read et al., "Classifier Chains for Multi-label Classification").

Each category has a logistic regression model. Its features are the words and stems of the whole text,
weighted by how often they occur close together, plus the probabilities of the preceding categories.
Training uses out-of-fold predictions for those probabilities, so later models learn how reliable they
are on unseen text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    counts_to_parent_indices,
    iter_slice_bounds,
    make_struct_array,
    text_udf,
    expand_struct,
)
from tillhouse.llm.hashing import tokenize_without_punctuation, distinct, hash_spans
from tillhouse.llm.training import Adam, labelled_sample, sample_texts, sigmoid

# Keywords used to derive subcategory labels when the annotations only say "toxic".
SEED_WORDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
}

_STEM_BYTES = range(3, 9)
_PREFILTER_MASK = np.uint64((1 << 20) - 1)
# A single stem match may be noise, especially in a long text. Each additional match nearby halves the uncertainty.
_DOUBT, _BURST_WORDS = 0.5, 32
_MIN_POSITIVE_TEXTS = 3
# G-test critical value for p = 0.0001.
_MIN_ASSOCIATION = 15.1
# Words that only indicate a language or topic are less than this many times as frequent in toxic texts.
_MIN_LIFT = 4
_MAX_FEATURES = 4096
_CELLS_PER_BATCH = 1 << 16
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.3
_L1_PENALTY, _L2_PENALTY = 0.1, 0.3


@dataclass(frozen=True)
class _FeatureMatrix:
    """A sparse text-by-feature matrix in COO format. Values approach 1 as a feature repeats within a short window."""

    texts: np.ndarray
    features: np.ndarray
    strengths: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.texts, weights[self.features] * self.strengths, self.shape[0]
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.features, values[self.texts] * self.strengths, self.shape[1]
        )

    def holders(self, group_ids: np.ndarray, num_groups: int) -> np.ndarray:
        """Return the document frequency of each feature per group, as a group-by-feature matrix."""
        counts = np.zeros(num_groups * self.shape[1], np.int64)
        for batch in (
            slice(start, start + _CELLS_PER_BATCH)
            for start in range(0, len(self.texts), _CELLS_PER_BATCH)
        ):
            np.add.at(
                counts,
                group_ids.take(self.texts[batch]) * self.shape[1]
                + self.features[batch],
                1,
            )
        return counts.reshape(num_groups, self.shape[1])

    def columns(self, feature_mask: np.ndarray) -> _FeatureMatrix:
        """Return the submatrix of the features selected by `feature_mask`."""
        cell_indices = np.flatnonzero(feature_mask[self.features])
        feature_ids = (np.cumsum(feature_mask) - 1)[self.features[cell_indices]]
        shape = self.shape[0], int(feature_mask.sum())
        return _FeatureMatrix(
            self.texts[cell_indices].astype(np.intp),
            feature_ids,
            self.strengths[cell_indices],
            shape,
        )


@dataclass(frozen=True)
class Vocabulary:
    """A feature vocabulary, stored as sorted hashes."""

    hashes: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(int(_PREFILTER_MASK) + 1, bool)
        prefilter[self.hashes & _PREFILTER_MASK] = True
        return prefilter

    def presence(self, texts: pa.Array) -> _FeatureMatrix:
        """Vectorize `texts` into a sparse feature matrix."""
        chunks = []
        for start, end in iter_slice_bounds(texts):
            text_ids, word_indices, hashes = _extract_features(texts[start:end])
            candidates = np.flatnonzero(
                self._sieve[(hashes & _PREFILTER_MASK).view(np.int64)]
            )
            feature_ids = np.minimum(
                np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
            )
            is_match = self.hashes[feature_ids] == hashes[candidates]
            word_indices = word_indices[candidates[is_match]]
            cells, counts = _burst_counts(
                (start + text_ids[word_indices]) << 32 | feature_ids[is_match],
                word_indices,
            )
            strengths = (1 - _DOUBT**counts).astype(np.float32)
            chunks.append(
                (
                    (cells >> 32).astype(np.int32),
                    (cells & 0xFFFFFFFF).astype(np.int32),
                    strengths,
                )
            )
        return _FeatureMatrix(
            *map(np.concatenate, zip(*chunks)), (len(texts), len(self.hashes))
        )


@dataclass(frozen=True)
class CategoryClassifier:
    """The linear model for one category. `earlier_weights` apply to the probabilities of the preceding categories."""

    feature_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: np.ndarray

    def probabilities(
        self, presence: _FeatureMatrix, earlier: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            presence.times(self.feature_weights)
            + (earlier * self.earlier_weights).sum(axis=1)
            + self.bias
        )

    def restricted_to(self, feature_mask: np.ndarray) -> CategoryClassifier:
        return CategoryClassifier(
            self.feature_weights[feature_mask], self.earlier_weights, self.bias
        )


@dataclass(frozen=True)
class ToxicityChain:
    """A chain with one classifier per category, in prediction order."""

    vocabulary: Vocabulary
    links: Mapping[str, CategoryClassifier]

    def probabilities(self, texts: pa.Array) -> dict[str, np.ndarray]:
        presence = self.vocabulary.presence(texts)
        scores = np.empty((len(texts), 0))
        for model in self.links.values():
            scores = np.column_stack([scores, model.probabilities(presence, scores)])
        return dict(zip(self.links, scores.T))


def train_toxicity_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_words: Mapping[str, Sequence[str]] = SEED_WORDS,
    folds: int = 3,
    max_rows: int = 12_000,
    max_bytes: int = 32 << 20,
) -> ToxicityChain:
    """Fit a chain for the 0/1 `categories` columns of `labels`, using at most `max_rows` texts and `max_bytes` in total.

    The last category is the overall label. Each entry of `seed_words` prepends a derived category to
    the chain, which is positive for texts that have the overall label and contain one of its words.
    With no training examples, every probability is 0.5.
    """
    sample = labelled_sample(documents, labels, categories, max_rows, max_bytes)
    texts = sample_texts(sample)
    annotated = {name: sample[name].to_numpy() == 1 for name in categories}
    derived = {
        name: annotated[categories[-1]] & _contains_seed_words(texts, words)
        for name, words in seed_words.items()
    }
    return fit_chain(texts, derived | annotated, folds)


def fit_chain(
    texts: pa.Array, labels: Mapping[str, np.ndarray], folds: int
) -> ToxicityChain:
    """Fit one classifier per entry of `labels`, in order. Duplicate texts are assigned to the same fold."""
    vocabulary = _frequent_features(texts.filter(np.any(list(labels.values()), axis=0)))
    presence = vocabulary.presence(texts)
    encoded = texts.cast(pa.binary()).to_pylist()
    fold_ids = np.array(
        [xxhash.xxh3_64_intdigest(text) % folds for text in encoded], np.int64
    )
    models, earlier = {}, np.empty((len(texts), 0))
    for category, truth in labels.items():
        doc_freqs = presence.holders(2 * fold_ids + truth, 2 * folds).reshape(
            folds, 2, presence.shape[1]
        )
        models[category] = _fit_link(
            presence, earlier, truth, np.ones(len(texts), bool), doc_freqs.sum(axis=0)
        )
        out_of_fold = np.zeros(len(texts))
        for fold in range(folds if len(models) < len(labels) else 0):
            model = _fit_link(
                presence,
                earlier,
                truth,
                fold_ids != fold,
                doc_freqs.sum(axis=0) - doc_freqs[fold],
            )
            active = model.feature_weights > 0
            out_of_fold += (fold_ids == fold) * model.restricted_to(
                active
            ).probabilities(presence.columns(active), earlier)
        earlier = np.column_stack([earlier, out_of_fold])

    active = np.any([model.feature_weights for model in models.values()], axis=0)
    models = {name: model.restricted_to(active) for name, model in models.items()}
    return ToxicityChain(Vocabulary(vocabulary.hashes[active]), models)


def score_toxicity(documents: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add a `<category>_score` column per category, and `flagged`, which is true if the last score exceeds 0.5.

    Scores depend only on `text`, so duplicate rows get the same scores. Null text is treated as
    empty. Existing columns with the same names are replaced.
    """

    def score(texts: pa.Array) -> pa.Array:
        scores = {
            f"{name}_score": values
            for name, values in chain.probabilities(texts).items()
        }
        return make_struct_array(**scores, flagged=list(scores.values())[-1] > 0.5)

    schema = (
        "".join(f"{name}_score double, " for name in chain.links) + "flagged boolean"
    )
    return expand_struct(documents, text_udf(score, schema)(F.col("text")))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index of each word, and the word index and hash of each feature.

    Features are whole words, including the trailing space, and their byte prefixes (stems).
    """
    words = tokenize_without_punctuation(texts)
    features = [
        (
            np.arange(len(words.starts)),
            hash_spans(words.data, words.starts, words.lengths + 1),
        )
    ]
    for size in _STEM_BYTES:
        indices = np.flatnonzero(words.lengths >= size)
        features.append(
            (
                indices,
                hash_spans(
                    words.data, words.starts[indices], np.full(len(indices), size)
                ),
            )
        )
    return counts_to_parent_indices(words.counts), *map(np.concatenate, zip(*features))


def _burst_counts(
    cells: np.ndarray, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells and the maximum count of each in a sliding window of `_BURST_WORDS` words.

    `word_indices` must be ascending within each cell.
    """
    order = np.argsort(cells, kind="stable")
    is_new = np.diff(cells[order], prepend=-1) > 0
    positions = np.cumsum(is_new) << 32 | word_indices[order]
    counts = np.arange(1, len(positions) + 1) - positions.searchsorted(
        positions - _BURST_WORDS, "right"
    )
    return cells[order[is_new]], np.maximum.reduceat(counts, np.flatnonzero(is_new))


def _contains_seed_words(texts: pa.Array, seed_words: Sequence[str]) -> np.ndarray:
    words = tokenize_without_punctuation(pa.array(seed_words, pa.string()))
    vocabulary = Vocabulary(
        distinct(hash_spans(words.data, words.starts, words.lengths + 1))
    )
    return vocabulary.presence(texts).times(np.ones(len(vocabulary.hashes))) > 0


def _frequent_features(positives: pa.Array) -> Vocabulary:
    hashes = [
        distinct(_extract_features(positives[start:end])[-1])
        for start, end in iter_slice_bounds(positives)
    ]
    vocabulary = Vocabulary(distinct(np.concatenate(hashes)))
    (doc_freqs,) = vocabulary.presence(positives).holders(
        np.zeros(len(positives), np.int64), 1
    )
    return Vocabulary(vocabulary.hashes[doc_freqs >= _MIN_POSITIVE_TEXTS])


def _discriminative_feature_mask(
    holders: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the features that are significantly more frequent in positive texts, by G-test and lift."""
    class_counts = class_counts[:, None] + 2e-9
    observed = np.array([holders + 1e-9, class_counts - holders - 1e-9])
    expected = observed.sum(axis=1, keepdims=True) * class_counts / class_counts.sum()
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(0, 1))
    negative_rate, positive_rate = observed[0] / class_counts
    g_statistic[positive_rate < _MIN_LIFT * negative_rate] = 0
    g_statistic[np.argsort(-g_statistic, kind="stable")[_MAX_FEATURES:]] = 0
    return g_statistic >= _MIN_ASSOCIATION


def _fit_link(
    presence: _FeatureMatrix,
    earlier: np.ndarray,
    truth: np.ndarray,
    rows: np.ndarray,
    holders: np.ndarray,
) -> CategoryClassifier:
    """Fit a logistic regression on the examples selected by the `rows` mask.

    Feature weights are constrained to be non-negative, so benign text cannot dilute abusive content.
    Positive examples are rare, so they are upweighted to balance the classes.
    `holders` is each feature's document frequency in the negative and the positive training rows.
    """
    sample_weights = rows * np.where(
        truth, max(1, (rows & ~truth).sum() / max(1, (rows & truth).sum())), 1
    )
    feature_mask = _discriminative_feature_mask(
        holders, np.bincount(truth[rows], minlength=2)
    )
    selected_features = presence.columns(feature_mask)
    model = CategoryClassifier(
        np.zeros(selected_features.shape[1]), np.zeros(earlier.shape[1]), np.zeros(1)
    )
    optimiser = Adam(model.feature_weights, model.earlier_weights, model.bias)
    for step in range(_TRAINING_STEPS):
        errors = (
            model.probabilities(selected_features, earlier) - truth
        ) * sample_weights
        optimiser.step(
            _LEARNING_RATE * (1 - step / _TRAINING_STEPS),
            selected_features.transposed_times(errors)
            + _L1_PENALTY
            + _L2_PENALTY * model.feature_weights,
            errors @ earlier + _L2_PENALTY * model.earlier_weights,
            errors.sum(keepdims=True),
        )
        np.maximum(model.feature_weights, 0, out=model.feature_weights)
    weights = np.zeros(presence.shape[1])
    weights[feature_mask] = model.feature_weights
    return CategoryClassifier(weights, model.earlier_weights, model.bias)
