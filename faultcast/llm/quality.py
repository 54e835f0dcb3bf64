"""A text quality classifier trained with positive-unlabelled (PU) learning.

Most web text is acceptable, so treating it as the negative class would bias the model. Instead,
the positive class prior is estimated (best-bin estimation; Garg et al., 2021), and a logistic
model minimises the non-negative unbiased risk (Kiryo et al., 2017). The features are
document-level statistics that need no vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultcast.functions.numbers import ColumnOrName
from faultcast.llm.arrays import (
    lists_to_matrix,
    run_start_mask,
    slice_by_text_bytes,
    matrix_to_lists,
)
from faultcast.llm.frames import bounded_sample, sanitize_text
from faultcast.llm.words import KINDS, hash_shingles, split_words
from faultcast.sources.workspace import materialize

MIN_SCORE = 0.3

# Added to ratio denominators so that very short texts do not produce extreme values.
_SMOOTHING_WORDS, _SMOOTHING_BYTES = 2, 10
_SCORE_BINS = 1000
_STEPS, _LEARNING_RATE = 400, 0.1


def score_quality(
    docs: DataFrame, labels: DataFrame, *, max_examples: int = 20_000
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability its ``text`` is high quality.

    Positive examples are documents with a ``quality`` of 1 in ``labels``, excluding the holdout
    set. No other labels are used, and features come only from the text. The texts are read once,
    and only their features are shuffled.

    Null text is scored as empty text. Duplicate rows and rows with null or duplicate ids are
    preserved, null and duplicate labels are tolerated, and empty input produces empty output.
    """
    examples = _build_training_examples(docs, labels)
    model = fit_quality_model(examples, max_examples=max_examples)
    return examples.select("doc_id", model.score("statistics").alias("score"))


def filter_by_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the full rows whose ``score_quality`` score is at least ``min_score``.

    Recomputing the features is cheaper than shuffling the texts to join them with their scores.
    """
    model = fit_quality_model(_build_training_examples(docs, labels))
    return docs.filter(model.score(text_statistics()) >= min_score)


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    positive_labels = labels.filter((F.col("quality") == 1) & ~is_held_out())
    positive_ids = positive_labels.groupBy("doc_id").agg(F.lit(True).alias("trusted"))
    features = docs.select("doc_id", text_statistics().alias("statistics"))
    return materialize(features.join(positive_ids, "doc_id", "left"))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout whose labels are reserved for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def text_statistics(text: ColumnOrName = "text") -> Column:
    """Compute the model features: character-class ratios, word lengths and repetition metrics.

    Long texts are not truncated. Null text is treated as empty and has all-zero features.
    """

    def compute_features(texts: pa.Array) -> pa.Array:
        return matrix_to_lists(
            np.concatenate(
                [
                    _extract_features(texts[chunk])
                    for chunk in slice_by_text_bytes(texts)
                ]
            )
        )

    return F.arrow_udf(compute_features, "array<float>")(sanitize_text(text))


def _extract_features(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    hashes = words.hashes
    num_texts = len(texts)
    text_indices = words.hashes.owners
    flat_indices = (
        np.repeat(np.arange(num_texts) * len(KINDS), words.texts.lengths) + words.kinds
    )
    kind_counts = np.bincount(flat_indices, minlength=num_texts * len(KINDS)).reshape(
        num_texts, -1
    )

    word_lengths = words.ends - words.starts
    trigrams = hash_shingles(hashes, 3)
    word_masks = [
        word_lengths <= 3,
        word_lengths >= 12,
        ~run_start_mask(hashes.values, text_indices),
    ]
    repeat_counts = [
        ngrams.lengths - ngrams.distinct().lengths for ngrams in (hashes, trigrams)
    ]
    word_counts = np.column_stack(
        [np.bincount(text_indices[m], minlength=num_texts) for m in word_masks]
        + repeat_counts
    )

    ratios = np.column_stack(
        [
            kind_counts / (words.texts.lengths[:, None] + _SMOOTHING_BYTES),
            word_counts / (hashes.lengths[:, None] + _SMOOTHING_WORDS),
        ]
    )
    return np.column_stack([ratios, np.sqrt(ratios), np.log1p(hashes.lengths)]).astype(
        np.float32
    )


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over ``text_statistics``, with the estimated positive class prior."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, features: ColumnOrName) -> Column:
        """Return the probability that a text is high quality, or the prior if untrained."""
        if not self.weights:
            return F.lit(self.prior)
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda x, weight: x * weight
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(self.bias), lambda acc, x: acc + x))
        )


def fit_quality_model(
    examples: DataFrame, *, max_examples: int = 20_000
) -> QualityModel:
    """Fit a model on a full corpus with ``doc_id``, ``statistics`` and ``trusted`` columns.

    Trusted rows are the labelled positives, with null treated as false. The unlabelled set is all
    rows. The weights are fitted on a hash-based sample of at most ``max_examples`` from each set;
    the prior is estimated from every row. The input is read several times, so checkpoint it first.

    Duplicate rows are all counted, ids are used only for sampling, and other columns are ignored.
    If there are too few positives to train on, every text scores 1.
    """
    in_first_fold = (F.xxhash64("doc_id", F.lit("half")) < 0).alias("half")
    examples = examples.select("doc_id", "statistics", "trusted", in_first_fold)
    samples = [
        bounded_sample(df, max_examples, "doc_id").toArrow()
        for df in (examples.filter("trusted"), examples)
    ]
    folds = [
        [sample.filter(pc.field("half") == is_first) for sample in samples]
        for is_first in (True, False)
    ]
    if not all(map(len, chain(*folds))):
        return QualityModel((), 0.0, 1.0)

    # Use out-of-fold scores, since a model overrates the positives it was trained on.
    first_model_score, second_model_score = (
        _PositiveUnlabelledTrainer(*fold).trusted_against_all().score("statistics")
        for fold in folds
    )
    prior = _estimate_prior(
        examples, F.when(F.col("half"), second_model_score).otherwise(first_model_score)
    )
    return _PositiveUnlabelledTrainer(*samples).positive_unlabelled(prior)


def _estimate_prior(examples: DataFrame, score: Column) -> float:
    """Estimate the positive class prior using best-bin estimation.

    For a score threshold that only positives reach, the prior is the fraction of the corpus above
    it divided by the fraction of labelled positives above it. The threshold with the lowest upper
    confidence bound on that ratio is used.
    """
    bins = examples.groupBy(F.floor(score * _SCORE_BINS))
    bin_counts = bins.agg(F.count("*"), F.count_if("trusted")).collect()
    tail_counts = np.cumsum(np.array(sorted(bin_counts, reverse=True))[:, 1:], axis=0)
    corpus_fraction, positive_fraction = (tail_counts / tail_counts[-1])[
        tail_counts[:, 1] > 0
    ].T
    confidence_margin = sum(math.sqrt(2 / total) for total in tail_counts[-1])
    best_bin = np.argmin((corpus_fraction + confidence_margin) / positive_fraction)
    return min(float(corpus_fraction[best_bin] / positive_fraction[best_bin]), 1.0)


class _PositiveUnlabelledTrainer:
    """Logistic regression trainer for standardised positive (trusted) and unlabelled samples."""

    def __init__(self, *samples: pa.Table) -> None:
        trusted, unlabelled = (
            lists_to_matrix(sample["statistics"].combine_chunks()) for sample in samples
        )
        self.mean = unlabelled.mean(axis=0)
        self.scale = unlabelled.std(axis=0) + 0.01
        self.trusted, self.unlabelled = (
            np.pad(
                (features - self.mean) / self.scale, ((0, 0), (0, 1)), constant_values=1
            )
            for features in (trusted, unlabelled)
        )
        # Regularise more when labelled positives are few, to avoid overfitting to them.
        self.ridge = 1e-4 + 2 / len(trusted)

    def trusted_against_all(self) -> QualityModel:
        """Fit a positive-vs-unlabelled classifier. Its scores rank well but are uncalibrated."""

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            return (
                _logistic_loss_and_gradient(self.trusted, weights, 1)[1]
                + _logistic_loss_and_gradient(self.unlabelled, weights, -1)[1]
            )

        return self._descend(compute_gradient, prior=0.5)

    def positive_unlabelled(self, prior: float) -> QualityModel:
        """Minimise ``prior * R(trusted, +) + max(0, R(unlabelled, -) - prior * R(trusted, -))``.

        The second term estimates the negative-class risk without labelled negatives. An estimate
        below zero indicates overfitting, so the term then contributes no gradient.
        """
        # Overestimating the prior causes false positives, while underestimating it only lowers
        # positive scores slightly, so train with a lower bound on the estimate.
        lower_prior = prior / (
            1 + 1.5 * math.sqrt((1 - prior) / prior / len(self.trusted))
        )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            _, positive_grad = _logistic_loss_and_gradient(self.trusted, weights, 1)
            unlabelled_risk, unlabelled_grad = _logistic_loss_and_gradient(
                self.unlabelled, weights, -1
            )
            correction_risk, correction_grad = _logistic_loss_and_gradient(
                self.trusted, weights, -1
            )
            is_nonnegative = unlabelled_risk >= lower_prior * correction_risk
            return lower_prior * positive_grad + is_nonnegative * (
                unlabelled_grad - lower_prior * correction_grad
            )

        return self._descend(compute_gradient, prior)

    def _descend(
        self, gradient_fn: Callable[[np.ndarray], np.ndarray], prior: float
    ) -> QualityModel:
        """Optimise the weights with Adam, decaying the learning rate linearly to zero."""
        weights, first_moment, second_moment = np.zeros(
            (3, self.trusted.shape[1]), np.float32
        )
        for step in range(1, _STEPS + 1):
            grad = gradient_fn(weights) + self.ridge * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        unscaled_weights = weights[:-1].astype(np.float64) / self.scale
        return QualityModel(
            tuple(unscaled_weights.tolist()),
            float(weights[-1] - unscaled_weights @ self.mean),
            prior,
        )


def _logistic_loss_and_gradient(
    features: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient when every row has ``label`` (1 or -1)."""
    margins = label * (features @ weights)
    losses = np.maximum(-margins, 0) + np.log1p(np.exp(-np.abs(margins)))
    return losses.mean(), label * (np.expm1(-losses) @ features) / len(features)
