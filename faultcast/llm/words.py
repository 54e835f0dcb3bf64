"""Vectorised word tokenisation and shingling that operate directly on UTF-8 bytes."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faultcast.llm.arrays import (
    GOLDEN,
    RaggedArray,
    hash_integers,
    lengths_to_offsets,
    concat_ranges,
)

# Character classes. Values >= STOP are non-whitespace; values >= DIGIT are alphanumeric.
SPACE, NEWLINE, STOP, EMPHASIS, PUNCTUATION, SYMBOL, DIGIT, UPPER, LETTER = KINDS = (
    range(9)
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)
    if char.isspace():
        return NEWLINE if char == "\n" else SPACE
    if category[0] in "LM":
        return UPPER if char.isupper() else LETTER
    if category[0] == "N":
        return DIGIT
    if char in ".,。、，":
        return STOP
    if char in "!?！？":
        return EMPHASIS
    return (
        PUNCTUATION
        if char in ":;'\"" or category in ("Pd", "Ps", "Pe", "Pi", "Pf")
        else SYMBOL
    )


_ASCII_CHAR_CLASSES = bytes(_classify_char(chr(code)) for code in range(128)).ljust(
    256, b"\0"
)


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each byte of valid UTF-8 to the class of the character it belongs to."""
    char_classes = np.frombuffer(
        bytearray(data).translate(_ASCII_CHAR_CLASSES), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    class_lookup = np.array(
        [_classify_char(chr(code_point)) for code_point in distinct], np.uint8
    )
    char_classes[non_ascii] = np.repeat(
        class_lookup[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return char_classes


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = hash_integers(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)

    long_spans = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    extra_blocks = (
        blocks[starts[span_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offsets, 8)]
    )
    np.add.at(hashes, span_idx, hash_integers(extra_blocks + hash_integers(offsets)))
    return hashes


@dataclass(frozen=True)
class Words:
    """Tokenised texts: a row of word ``hashes`` per text, and word byte offsets into ``texts``."""

    texts: RaggedArray
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray


def split_words(texts: pa.Array, *, alphanumeric: bool = False) -> Words:
    """Split on whitespace like ``str.split``, or on all non-alphanumerics if ``alphanumeric``."""
    encoded = RaggedArray.from_arrow(texts)
    char_classes = classify_bytes(encoded.values)
    in_word = char_classes >= (DIGIT if alphanumeric else STOP)
    is_boundary = np.zeros(len(in_word) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[encoded.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    hashes = hash_spans(encoded.values, starts, ends)
    return Words(
        encoded,
        char_classes,
        starts,
        ends,
        RaggedArray(hashes, starts.searchsorted(encoded.offsets)),
    )


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` words, in order. Shorter or empty texts yield one hash."""
    starts = words.offsets[:-1] + width * np.arange(len(words))
    padded = np.zeros(len(words.values) + width * (len(words) + 1), np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    hashes = padded[:-width].copy()
    for shift in range(1, width):
        hashes *= GOLDEN
        hashes += padded[shift : shift - width]
    counts = np.maximum(words.lengths - width + 1, 1)
    return RaggedArray(
        hash_integers(hashes[concat_ranges(starts, counts)]), lengths_to_offsets(counts)
    )


def shingle_sets(
    texts: pa.Array, width: int, *, alphanumeric: bool = False
) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text, ignoring case."""
    words = split_words(pc.utf8_lower(texts), alphanumeric=alphanumeric)
    return hash_shingles(words.hashes, width).distinct()
