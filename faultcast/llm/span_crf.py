"""A semi-Markov conditional random field over candidate segments (Sarawagi and Cohen, 2004).

A labelling splits a text into typed entities of bounded length and single outside tokens. Its score
is the sum of its entities' feature weights, plus a transition weight for each pair of adjacent
entities. Training maximises the likelihood of annotated examples; decoding predicts boundaries and
types jointly.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.arrays import concat_ranges
from faultcast.llm.frames import bounded_sample, sanitize_text
from faultcast.llm.segments import FEATURE_BITS, MAX_TOKENS, Tokens

Span = tuple[int, int, str]
SPANS_TYPE = "array<struct<start: long, end: long, kind: string>>"

_LOG_ZERO = -1e4
_EPOCHS = 3
_EXAMPLES_PER_STEP = 48
_LEARNING_RATE = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Feature ``weights`` and transition weights (``touching``) for the entity types ``kinds``."""

    kinds: Sequence[str]
    weights: np.ndarray
    touching: np.ndarray

    def decode(self, texts: pa.Array) -> dict[int, list[Span]]:
        """Return the best labelling of each text with entities, as half-open code point ranges."""
        tokens, segments = Tokens(texts), []
        # Outside tokens score zero, so a segment below this threshold is never on the best path.
        min_score = -2 * self.touching.max(initial=0)
        for first, last, features in tokens.candidates():
            scores = self.scores(features)
            rows, labels = np.nonzero(scores > min_score)
            columns = last[rows] + 1, first[rows], labels, scores[rows, labels]
            segments.extend(zip(*(values.tolist() for values in columns)))

        spans_by_text = {}
        for text_idx, group in groupby(
            sorted(segments), lambda segment: tokens.texts[segment[1]]
        ):
            if path := self._best_path(list(group)):
                stop, first, labels, _ = map(np.array, zip(*path))
                starts, ends = tokens.code_points(first, stop - 1)
                names = [self.kinds[label] for label in labels]
                spans_by_text[int(text_idx)] = list(
                    zip(starts.tolist(), ends.tolist(), names)
                )
        return spans_by_text

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the score of each segment for each entity type."""
        return sum(self.weights.take(template, axis=0) for template in features.T)

    def _best_path(self, segments: list[tuple[int, int, int, float]]) -> list[tuple]:
        """Run Viterbi decoding over (end, start, label, score) segments sorted by end."""
        ends = [segment[0] for segment in segments]
        # path_scores[i] is the score of the best path ending in segment i.
        # prefix_best[i] is the (score, last segment) of the best path over the segments before i.
        path_scores = []
        backpointers = []
        prefix_best = [(0.0, -1)]
        for idx, (_, start, label, score) in enumerate(segments):
            adjacent = range(bisect_left(ends, start), bisect_right(ends, start))
            options = [
                (path_scores[i] + self.touching[segments[i][2], label], i)
                for i in adjacent
            ]
            prev_score, prev_idx = max([prefix_best[adjacent.start], *options])
            path_scores.append(prev_score + score)
            backpointers.append(prev_idx)
            prefix_best.append(max(prefix_best[-1], (path_scores[-1], idx)))
        path, idx = [], prefix_best[-1][1]
        while idx >= 0:
            path.append(segments[idx])
            idx = backpointers[idx]
        return path[::-1]


def fit_span_model(
    examples: DataFrame, *, max_examples: int = 5000, max_example_chars: int = 500
) -> SpanModel:
    """Fit a span model on short passages with ``text`` and ``spans`` (``SPANS_TYPE``) columns.

    Up to ``max_examples`` texts no longer than ``max_example_chars`` are sampled by hash. Null
    ``spans`` are treated as empty. Spans that match no candidate segment cannot be learned and are
    ignored. A model trained without spans predicts none.
    """
    short_df = examples.select(sanitize_text().alias("text"), "spans")
    short_df = short_df.filter(F.length("text") <= max_example_chars)
    sample = bounded_sample(short_df, max_examples, "text").toArrow()
    annotations = [spans or [] for spans in sample["spans"].to_pylist()]
    kinds = sorted({span["kind"] for spans in annotations for span in spans})
    shapes = (1 << FEATURE_BITS, len(kinds)), (len(kinds), len(kinds))
    model = SpanModel(kinds, *(np.zeros(shape, np.float32) for shape in shapes))

    tokens = Tokens(sample["text"].combine_chunks())
    if kinds and (candidates := list(tokens.candidates())):
        first, last, features = map(np.concatenate, zip(*candidates))
        _train(
            model,
            tokens,
            first,
            last,
            features,
            _assign_gold_labels(tokens, first, last, annotations, kinds),
        )
    return model


def _assign_gold_labels(
    tokens: Tokens,
    first: np.ndarray,
    last: np.ndarray,
    annotations: list,
    kinds: list[str],
) -> np.ndarray:
    """Return each candidate's gold label as an index into ``kinds``, or -1 if unannotated."""
    starts, ends = tokens.code_points(first, last)
    candidate_offsets = first.searchsorted(tokens.offsets)
    gold = np.full(len(first), -1)
    for text_idx, spans in enumerate(annotations):
        rows = slice(candidate_offsets[text_idx], candidate_offsets[text_idx + 1])
        for span in spans:
            is_match = (starts[rows] == span["start"]) & (ends[rows] == span["end"])
            gold[rows][is_match] = kinds.index(span["kind"])
    return gold


def _train(
    model: SpanModel,
    tokens: Tokens,
    first: np.ndarray,
    last: np.ndarray,
    features: np.ndarray,
    gold: np.ndarray,
) -> None:
    """Maximise log-likelihood with AdaGrad; the gradient is observed minus expected features."""
    candidate_offsets = first.searchsorted(tokens.offsets)
    token_counts = np.diff(tokens.offsets)
    grad_sq_sums = [
        np.full_like(param, 0.1) for param in (model.weights, model.touching)
    ]
    shuffle = np.random.default_rng(0).permutation
    order = np.concatenate(
        [shuffle(np.flatnonzero(np.diff(candidate_offsets))) for _ in range(_EPOCHS)]
    )
    for batch_start in range(0, len(order), _EXAMPLES_PER_STEP):
        text_idx = order[batch_start : batch_start + _EXAMPLES_PER_STEP]
        counts = candidate_offsets[text_idx + 1] - candidate_offsets[text_idx]
        rows = concat_ranges(candidate_offsets[text_idx], counts)
        batch_idx = np.repeat(np.arange(len(text_idx)), counts)
        cells = (
            first[rows] - tokens.offsets[text_idx][batch_idx],
            last[rows] - first[rows],
            batch_idx,
        )
        shape = (
            token_counts[text_idx].max(),
            MAX_TOKENS,
            len(text_idx),
            len(model.kinds),
        )
        lattice = np.full(shape, _LOG_ZERO, np.float32)
        lattice[cells] = model.scores(features[rows])
        marginals, expected_transitions = compute_marginals(lattice, model.touching)

        score_grad = -marginals[cells]
        transition_grad = -expected_transitions
        gold_idx = np.flatnonzero(gold[rows] >= 0)
        score_grad[gold_idx, gold[rows[gold_idx]]] += 1
        left = rows[gold_idx[:-1]]
        right = rows[gold_idx[1:]]
        adjacent = (last[left] + 1 == first[right]) & (
            batch_idx[gold_idx[:-1]] == batch_idx[gold_idx[1:]]
        )
        np.add.at(transition_grad, (gold[left[adjacent]], gold[right[adjacent]]), 1)

        active = np.flatnonzero(np.abs(score_grad).max(axis=1) > 1e-3)
        feature_idx, inverse = np.unique(
            features[rows[active]].ravel(), return_inverse=True
        )
        weight_grad = np.zeros((len(feature_idx), len(model.kinds)), np.float32)
        np.add.at(
            weight_grad,
            inverse,
            np.repeat(score_grad[active], features.shape[1], axis=0),
        )
        updates = (model.weights, feature_idx, weight_grad), (
            model.touching,
            slice(None),
            transition_grad,
        )
        for grad_sq_sum, (param, idx, grad) in zip(grad_sq_sums, updates):
            grad_sq_sum[idx] += grad**2
            param[idx] += _LEARNING_RATE * grad / np.sqrt(grad_sq_sum[idx])


def compute_marginals(
    lattice: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward over scores indexed by (start, length - 1, text, label).

    Returns the marginal probability of each entity and the expected transition count for each pair
    of labels.
    """
    n_tokens, max_length, batch_size, n_labels = lattice.shape
    # Model outside tokens as an extra label of length one, with zero score and transition weights.
    scores = np.pad(lattice, [(0, 0)] * 3 + [(0, 1)], constant_values=_LOG_ZERO)
    scores[:, 0, :, n_labels] = 0
    padded_transitions = np.pad(transitions, (0, 1))

    alpha = np.full((n_tokens + 1, batch_size, n_labels + 1), _LOG_ZERO, np.float32)
    alpha[0, :, n_labels] = 0
    alpha_start = np.empty_like(alpha[:-1])
    for pos in range(n_tokens):
        alpha_start[pos] = _logsumexp(
            alpha[pos].T[:, :, None] + padded_transitions[:, None, :]
        )
        lengths = np.arange(min(max_length, pos + 1))
        alpha[pos + 1] = _logsumexp(
            alpha_start[pos - lengths] + scores[pos - lengths, lengths]
        )

    beta = np.full(
        (n_tokens + max_length, batch_size, n_labels + 1), _LOG_ZERO, np.float32
    )
    beta[n_tokens] = 0
    beta_start = np.empty_like(alpha_start)
    for pos in reversed(range(n_tokens)):
        scores[pos] += beta[pos + 1 : pos + 1 + max_length]
        beta_start[pos] = _logsumexp(scores[pos])
        beta[pos] = _logsumexp(
            beta_start[pos].T[:, :, None] + padded_transitions.T[:, None, :]
        )

    log_z = _logsumexp(alpha[n_tokens].T)[:, None]
    transition_probs = np.exp(
        (alpha[:-1] - log_z)[..., None] + padded_transitions + beta_start[:, :, None, :]
    )
    entity_probs = np.exp((alpha_start - log_z)[:, None] + scores)
    return (
        entity_probs[..., :n_labels],
        transition_probs.sum(axis=(0, 1))[:n_labels, :n_labels],
    )


def _logsumexp(values: np.ndarray) -> np.ndarray:
    max_value = values.max(axis=0)
    return max_value + np.log(np.exp(np.maximum(values - max_value, -60)).sum(axis=0))
