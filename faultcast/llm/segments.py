"""Candidate segment generation and span-level feature extraction for the span model.

A token is a run of letters and digits, or any other visible character. A segment is up to
``MAX_TOKENS`` tokens on one line. It is a candidate if it contains or closely follows a *trigger*:
a digit, an at sign, a cue word, or a token whose length and capitalisation suggest a secret key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultcast.llm.arrays import (
    RaggedArray,
    combine,
    lengths_to_offsets,
    run_start_mask,
)
from faultcast.llm.words import (
    DIGIT,
    NEWLINE,
    STOP,
    UPPER,
    classify_bytes,
    hash_spans,
    split_words,
)

MAX_TOKENS = 16
FEATURE_BITS = 17

# Words that typically precede a name or a secret, or act as separators in an e-mail address.
CUE_WORDS = "mr mrs ms dr prof herr frau mme sr sra dear name regards password token key secret @ dot"

_CONTEXT_WINDOW = 3
_KEY_BYTES, _PREFIX_BYTES = 20, 4
_STARTS_PER_BATCH = 4096
_GLUED, _SPACED, _NEW_LINE, _NEW_TEXT = range(4)


def _hash_words(words: str) -> np.ndarray:
    return split_words(pa.array([words])).hashes.values


class Tokens:
    """Tokens for a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array) -> None:
        encoded = RaggedArray.from_arrow(texts)
        data = encoded.values
        char_classes = classify_bytes(encoded.values)
        is_boundary = np.append(data & 0xC0 != 0x80, True)
        continuations = np.flatnonzero(~is_boundary)
        is_boundary[1:-1] &= (char_classes[1:] < DIGIT) | (char_classes[:-1] < DIGIT)
        is_boundary[encoded.offsets] = True
        starts = np.flatnonzero(is_boundary[:-1] & (char_classes >= STOP))
        ends = np.flatnonzero(is_boundary[1:] & (char_classes >= STOP)) + 1

        self.offsets = starts.searchsorted(encoded.offsets)
        self.texts = np.repeat(np.arange(len(texts)), np.diff(self.offsets))
        self._bytes = encoded.offsets, starts, ends, continuations
        self._words = hash_spans(
            RaggedArray.from_arrow(pc.ascii_lower(texts)).values, starts, ends
        )
        self._prefixes = hash_spans(
            data, starts, np.minimum(ends, starts + _PREFIX_BYTES)
        )

        def count_per_token(char_class: int) -> np.ndarray:
            token_bins = starts.searchsorted(
                np.flatnonzero(char_classes == char_class), "right"
            )
            return np.bincount(token_bins, minlength=len(starts) + 1)[1:]

        lengths = ends - starts
        n_digits = count_per_token(DIGIT)
        n_upper = count_per_token(UPPER)
        self._gaps = np.where(starts == np.roll(ends, 1), _GLUED, _SPACED)
        self._gaps[np.roll(count_per_token(NEWLINE), 1) > 0] = _NEW_LINE
        self._gaps[run_start_mask(self.texts)] = _NEW_TEXT

        # The outline is a coarse word shape; punctuation and symbols use their own hash.
        # The full shape adds the token length, which is exact for numbers (capped at 20).
        is_word = char_classes[starts] >= DIGIT
        is_number = n_digits == lengths
        shape_flags = [
            n_digits > 0,
            is_number,
            char_classes[starts] == UPPER,
            n_upper > 1,
        ]
        outlines = sum(
            flag.astype(np.uint8) << bit for bit, flag in enumerate(shape_flags)
        )
        self._outlines = np.where(is_word, outlines.astype(np.uint64), self._words)
        self._sizes = np.where(is_number, np.minimum(lengths, 20), lengths // 16)

        is_key_like = (lengths >= _KEY_BYTES) & (n_upper > 1)
        is_cue = np.isin(self._words, _hash_words(CUE_WORDS))
        self._triggers = lengths_to_offsets((n_digits > 0) | is_key_like | is_cue)
        above_octet = is_number & (lengths > 3)
        three_digit = np.flatnonzero(is_number & (lengths == 3))
        above_octet[three_digit] = (
            data[starts[three_digit, None] + np.arange(3)] - 48
        ) @ [100, 10, 1] > 255
        self._tallied = {
            "digits": n_digits,
            "words": is_word & (n_digits == 0),
            "above_octet": above_octet,
            "ats": np.isin(self._words, _hash_words("@ at")),
            "dots": np.isin(self._words, _hash_words("dot")),
        }

    def code_points(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert token ranges ``first`` to ``last`` into code point offsets within each text."""
        text_offsets, starts, ends, continuations = self._bytes
        byte_offsets = text_offsets[self.texts[first]], starts[first], ends[last]
        text_start, start, end = (
            pos - continuations.searchsorted(pos) for pos in byte_offsets
        )
        return start - text_start, end - text_start

    def candidates(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of candidate segments as (first token, last token, feature indices)."""
        token_idx = np.arange(len(self.texts))
        prior_triggers = self._triggers[
            np.maximum(token_idx - _CONTEXT_WINDOW, self.offsets[self.texts])
        ]
        line_offsets = np.append(
            np.flatnonzero(self._gaps >= _NEW_LINE), len(token_idx)
        )
        max_ends = np.minimum(
            token_idx + MAX_TOKENS, np.repeat(line_offsets[1:], np.diff(line_offsets))
        )
        candidate_starts = np.flatnonzero(self._triggers[max_ends] > prior_triggers)
        for offset in range(0, len(candidate_starts), _STARTS_PER_BATCH):
            first = candidate_starts[offset : offset + _STARTS_PER_BATCH, None]
            last = np.minimum(first + np.arange(MAX_TOKENS), max_ends[first] - 1)
            valid = last - first == np.arange(MAX_TOKENS)
            valid &= self._triggers[last + 1] > prior_triggers[first]
            values = [
                np.broadcast_to(v, valid.shape)[valid]
                for v in self._features(first, last)
            ]
            values = np.column_stack([value.astype(np.uint64) for value in values])
            hashed = combine(np.arange(values.shape[1]), values)
            feature_idx = (hashed >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
            yield np.broadcast_to(first, valid.shape)[valid], last[valid], feature_idx

    def _features(self, first: np.ndarray, last: np.ndarray) -> list[np.ndarray]:
        """Evaluate each feature template, with a row per start token and a column per length."""

        def get_neighbour(
            values: np.ndarray, token_idx: np.ndarray, step: int
        ) -> np.ndarray:
            neighbour = np.clip(token_idx + step, 0, len(self.texts) - 1)
            valid = (neighbour == token_idx + step) & (
                self.texts[neighbour] == self.texts[token_idx]
            )
            return np.where(valid, values[neighbour], _NEW_TEXT)

        def hash_sequence(*token_features: np.ndarray) -> np.ndarray:
            return np.cumsum(combine(last - first, *token_features), axis=1)

        counts = {
            name: np.cumsum(values[last], axis=1)
            for name, values in self._tallied.items()
        }
        inner_gaps = np.where(last > first, self._gaps[last], _GLUED)
        n_spaces = np.cumsum(inner_gaps, axis=1)
        n_words = np.minimum(counts["words"], 5)
        outline = hash_sequence(self._outlines[last], inner_gaps)
        prev_words = [
            get_neighbour(self._words, first, -step)
            for step in range(1, _CONTEXT_WINDOW + 1)
        ]
        left_context = get_neighbour(self._outlines, first, -1), self._gaps[first]
        right_context = get_neighbour(self._outlines, last, 1), get_neighbour(
            self._gaps, last, 1
        )
        return [
            np.zeros_like(first),
            last - first,
            outline,
            hash_sequence(self._outlines[last], self._sizes[last], inner_gaps),
            combine(np.minimum(counts["digits"], 20), n_words),
            combine(outline, counts["above_octet"] > 0),
            combine(counts["ats"], counts["dots"], n_spaces > 0),
            combine(n_spaces, n_words),
            combine(self._outlines[first], self._outlines[last]),
            combine(*left_context, self._outlines[first]),
            combine(*right_context, self._outlines[last]),
            combine(*left_context, get_neighbour(self._gaps, first, -1)),
            combine(*right_context, get_neighbour(self._gaps, last, 2)),
            combine(self._prefixes[first], self._sizes[first], last > first),
            self._words[first],
            self._words[last],
            get_neighbour(self._words, last, -1),
            get_neighbour(self._words, first, 1),
            get_neighbour(self._words, last, 1),
            *prev_words,
        ]
