"""Byte-pair encoding and decoding, with long texts encoded in parallel by tree concatenation.

Long texts are split recursively at the midpoint, regardless of token boundaries, and the leaves
are encoded by separate tasks. Tokens near a split may be incorrect, so the halves are merged
bottom-up: a window around each boundary is re-encoded and doubled until its tokens match both sides.
"""

from __future__ import annotations

import os
import string
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultcast.llm.arrays import (
    Batches,
    RaggedArray,
    column_to_numpy,
    group_offsets,
    lengths_to_offsets,
    release_freed_memory,
    rebatch_by_text_bytes,
    slice_by_text_bytes,
    rebatch_by_group,
)
from faultcast.llm.frames import broadcast, select_id_and_text
from faultcast.llm.words import STOP, classify_bytes

TOKEN_ID_DTYPE = "<u4"
MAX_TOKENIZER_BYTES = 64 << 20

_DOCUMENT_KEYS = ["doc_id", "digest"]
# Bytes of text per batched word lookup, and the maximum size of the word cache in bytes.
_LOOKUP_BYTES, _MEMO_BYTES = 8 << 20, 24 << 20
_WORDS_PER_BATCH = 2_000
_INITIAL_WINDOW_SIZE = 128
# Number of tokens that must match on each side of a boundary. This exceeds the number of tokens
# produced by splitting any special token or contraction.
_MIN_MATCHING_TOKENS = 16
# Candidate word separator sets, each mapped to a sample text split before those separators.
_SEPARATOR_PROBES = {
    " ": ("It's", " 12", "  words,", " \n Ünï", " !"),
    "\n": ("It's", "\n12", "\n\nwords.", "\n Ünï", "\n!"),
    ".,!?": ("It's", ", 12", ".5", ",000", "... words", "!? A", "?b", ".\n"),
}


def get_default_tokenizer_path() -> str:
    """Return the default tokenizer's path, based on the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    leaf_chars: int = 16_384,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens`` and ``ids`` (little-endian uint32).

    The token IDs match the tokenizers library's output for the full text using the JSON file
    ``tokenizer_file``, without added special tokens, truncation or padding. If ``decoded`` is true,
    a ``decoded`` column holds the same result as ``decode``, avoiding a second pass through Python.

    Texts of up to ``leaf_chars`` bytes are encoded without a shuffle. Longer texts are split into
    leaves of at most ``leaf_chars`` characters and shuffled. Null texts are treated as empty and
    have no tokens. Duplicate rows and rows with null or duplicate IDs are preserved, and other
    columns are ignored. Empty input produces empty output.
    """
    codec_broadcast = _broadcast_codec(docs, tokenizer_file)
    schema = "doc_id long, n_tokens long, ids binary" + ", decoded string" * decoded

    def build_output_batch(
        codec: CachedTokenizer, doc_ids: pa.Array, ids: RaggedArray
    ) -> pa.RecordBatch:
        batch = pa.record_batch(
            {"doc_id": doc_ids, "n_tokens": ids.lengths, "ids": ids.to_arrow()}
        )
        return batch.append_column("decoded", codec.decode(ids)) if decoded else batch

    def encode_short_texts(batches: Batches) -> Iterator[pa.RecordBatch]:
        codec = codec_broadcast.value
        for batch, ids in codec.encode_batches(batches):
            yield build_output_batch(codec, batch["doc_id"], ids)

    def split_into_leaves(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, text in enumerate(batch["text"]):
                leaves = split_text_recursively(text.as_py(), leaf_chars)
                keys = batch.select(_DOCUMENT_KEYS).take([row_index] * len(leaves))
                leaf_keys = keys.append_column("leaf", pa.array(range(len(leaves))))
                yield leaf_keys.append_column("text", pa.array(leaves))

    def encode_leaves(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch, ids in codec_broadcast.value.encode_batches(batches):
            yield batch.append_column("ids", ids.to_arrow())

    def merge_leaves(batches: Batches) -> Iterator[pa.RecordBatch]:
        codec = codec_broadcast.value
        for batch in rebatch_by_group(rebatch_by_text_bytes(batches), _DOCUMENT_KEYS):
            for start, end in pairwise(group_offsets(batch, _DOCUMENT_KEYS)):
                leaves = batch[start:end]
                leaf_token_ids = [
                    np.frombuffer(ids, TOKEN_ID_DTYPE)
                    for ids in leaves["ids"].to_pylist()
                ]
                _, ids = codec.concatenate(
                    list(zip(leaves["text"].to_pylist(), leaf_token_ids))
                )
                output_batch = build_output_batch(
                    codec,
                    leaves["doc_id"][:1],
                    RaggedArray(ids, lengths_to_offsets([len(ids)])),
                )
                for _ in range(column_to_numpy(leaves, "count")[0]):
                    yield output_batch

    texts_df = select_id_and_text(docs)
    is_long = F.octet_length("text") > leaf_chars
    long_texts_df = texts_df.filter(is_long).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    leaves_df = long_texts_df.mapInArrow(
        split_into_leaves, "doc_id long, digest binary, leaf long, text string"
    )
    # This shuffle distributes leaves across the cluster and deduplicates those from duplicate rows.
    leaves_df = leaves_df.groupBy(*leaves_df.columns).count()
    merged_df = (
        leaves_df.mapInArrow(encode_leaves, f"{leaves_df.schema.toDDL()}, ids binary")
        .repartition(*_DOCUMENT_KEYS)
        .sortWithinPartitions(*_DOCUMENT_KEYS, "leaf")
        .mapInArrow(merge_leaves, schema)
    )
    return (
        texts_df.filter(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .union(merged_df)
    )


def decode(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode the packed ``ids`` into a ``decoded`` column, keeping special tokens.

    Null ``ids`` are treated as empty.
    """
    codec_broadcast = _broadcast_codec(encoded_df, tokenizer_file)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_broadcast.value
        for ids in batches:
            chunks = (
                RaggedArray.from_arrow(ids[row_slice], TOKEN_ID_DTYPE)
                for row_slice in slice_by_text_bytes(ids)
            )
            yield pa.concat_arrays([codec.decode(chunk) for chunk in chunks])

    ids = F.coalesce("ids", F.lit(b""))
    return encoded_df.withColumn("decoded", F.arrow_udf(decode_batches, "string")(ids))


def with_digests(decoded: DataFrame) -> DataFrame:
    """Add SHA-256 digests of ``ids`` and ``decoded``, and drop the ``decoded`` column."""
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return decoded.select("doc_id", "n_tokens", *digests, "ids")


def split_text_recursively(text: str, leaf_chars: int) -> list[str]:
    """Recursively split a text in half and return the leaves.

    Split points skip past combining marks, which may compose with their base character.
    """
    split_index = len(text) // 2
    while split_index < len(text) and unicodedata.combining(text[split_index]):
        split_index += 1
    if len(text) <= leaf_chars or split_index in (0, len(text)):
        return [text]
    return split_text_recursively(
        text[:split_index], leaf_chars
    ) + split_text_recursively(text[split_index:], leaf_chars)


def _broadcast_codec(df: DataFrame, tokenizer_file: str) -> Broadcast:
    path = Path(tokenizer_file)
    if path.stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return broadcast(df.sparkSession, CachedTokenizer(path.read_text(encoding="utf-8")))


class CachedTokenizer:
    """A tokenizer with a bounded cache of encoded words, reused across tasks on a worker."""

    def __init__(self, source: str, memo_bytes: int = _MEMO_BYTES) -> None:
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab_size = max(self.tokenizer.get_vocab().values()) + 1
        self.tokens = pa.array(
            map(self.tokenizer.id_to_token, range(vocab_size)), pa.string()
        )
        self.separators = "".join(filter(self._splits_before, _SEPARATOR_PROBES))
        self.memo_bytes = memo_bytes
        self.memo = pa.record_batch(
            [[], []], pa.schema({"word": pa.string(), "ids": pa.binary()})
        )

    def encode_batches(
        self, batches: Batches
    ) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
        """Yield the input rows in small batches, each paired with the token IDs of its ``text``."""
        if not self.separators:
            for batch in rebatch_by_text_bytes(batches):
                yield batch, self._encode_each(batch["text"].to_pylist())
            return
        for batch in rebatch_by_text_bytes(batches, _LOOKUP_BYTES):
            chunks = [
                batch[row_slice] for row_slice in slice_by_text_bytes(batch["text"])
            ]
            words, word_offsets = zip(
                *(_pretokenize(chunk["text"], self.separators) for chunk in chunks)
            )
            cached_ids, cache_indices = self._look_up(words)
            indices_by_chunk = RaggedArray(
                cache_indices,
                lengths_to_offsets([len(chunk_words) for chunk_words in words]),
            )
            for chunk_index, chunk in enumerate(chunks):
                ids = cached_ids.take(indices_by_chunk[chunk_index])
                yield chunk, RaggedArray(
                    ids.values, ids.offsets[word_offsets[chunk_index]]
                )

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each row of token IDs, joining tokens with spaces if there is no decoder."""
        if self.tokenizer.decoder is None:
            tokens = pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
            return pc.binary_join(tokens, " ")
        sequences = [ids[row_index].tolist() for row_index in range(len(ids))]
        return pa.array(
            self.tokenizer.decode_batch(sequences, skip_special_tokens=False),
            pa.string(),
        )

    def concatenate(
        self, leaves: Sequence[tuple[str, np.ndarray]]
    ) -> tuple[str, np.ndarray]:
        """Merge consecutive leaves into the full text and its token IDs."""
        if len(leaves) == 1:
            return leaves[0]
        left_text, left_ids = self.concatenate(leaves[: len(leaves) // 2])
        right_text, right_ids = self.concatenate(leaves[len(leaves) // 2 :])
        window_size = _INITIAL_WINDOW_SIZE
        while window_size < max(len(left_text), len(right_text)):
            tail_text = left_text[-window_size:]
            head_text = right_text[:window_size]
            window_ids, tail_ids, head_ids = self._encode_each(
                [tail_text + head_text, tail_text, head_text]
            )
            # The tokens at each end of the window that are unchanged by the merge ...
            stable_left = _common_prefix_length(window_ids, tail_ids)
            stable_right = _common_prefix_length(window_ids[::-1], head_ids[::-1])
            stale_left = len(tail_ids) - stable_left
            stale_right = len(head_ids) - stable_right
            # ... must overlap the tokens unaffected by truncation at the window's edges.
            overlap_left = (
                _common_prefix_length(tail_ids[::-1], left_ids[::-1]) - stale_left
            )
            overlap_right = _common_prefix_length(head_ids, right_ids) - stale_right
            ends_are_disjoint = stable_left + stable_right <= len(window_ids)
            if (
                ends_are_disjoint
                and min(overlap_left, overlap_right) >= _MIN_MATCHING_TOKENS
            ):
                boundary_ids = window_ids[stable_left : len(window_ids) - stable_right]
                ids = np.concatenate(
                    [
                        left_ids[: len(left_ids) - stale_left],
                        boundary_ids,
                        right_ids[stale_right:],
                    ]
                )
                return left_text + right_text, ids
            window_size *= 2
        return (
            left_text + right_text,
            self._encode_each([left_text + right_text]).values,
        )

    def _encode_each(self, texts: Sequence[str]) -> RaggedArray:
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return RaggedArray(
            np.fromiter(chain(*ids), TOKEN_ID_DTYPE),
            lengths_to_offsets([len(row) for row in ids]),
        )

    def _look_up(self, words: Sequence[pa.Array]) -> tuple[RaggedArray, np.ndarray]:
        """Encode cache misses, then return the cached token IDs and each word's index into them.

        A full cache evicts its newer half, since frequent words tend to be seen first.
        """
        cache_indices, uncached_words = self._number(words)
        release_freed_memory()
        new_entries = pa.record_batch(
            {
                "word": uncached_words,
                "ids": self._encode_words(uncached_words).to_arrow(),
            }
        )
        all_entries = self.memo = pa.concat_batches([self.memo, new_entries])
        while len(self.memo) and self.memo.nbytes > self.memo_bytes:
            self.memo = self.memo[: len(self.memo) // 2]
        return RaggedArray.from_arrow(all_entries["ids"], TOKEN_ID_DTYPE), cache_indices

    def _number(self, words: Sequence[pa.Array]) -> tuple[np.ndarray, pa.Array]:
        """Return each word's cache index, assuming misses are appended, and the uncached words.

        The hash table is built on the input words only, since one built on the cache would be
        several times the cache's size.
        """
        dictionary_array = pa.chunked_array(words).dictionary_encode().combine_chunks()
        match_indices = pc.index_in(self.memo["word"], dictionary_array.dictionary)
        cache_indices = np.full(len(dictionary_array.dictionary), -1, np.int32)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self.memo) + np.arange(len(miss_indices))
        return cache_indices[
            dictionary_array.indices.to_numpy()
        ], dictionary_array.dictionary.take(miss_indices)

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode each word independently."""
        ids = [np.zeros(0, TOKEN_ID_DTYPE)]
        token_counts = [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_BATCH):
            chunk = words[start : start + _WORDS_PER_BATCH].to_pylist()
            encoding = self.tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID_DTYPE))
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
            )
        return RaggedArray(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(token_counts))
        )

    def _splits_before(self, separators: str) -> bool:
        """Return whether words can be split before ``separators`` and encoded independently.

        This requires that no token spans a word and the separator that follows it.
        """
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        has_spanning_token = any(
            token.rstrip or set(separators) & set(token.content)
            for token in added_tokens
        )
        if pre_tokenizer is None or has_spanning_token:
            return False

        def normalize_and_split(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        sample = _SEPARATOR_PROBES[separators]
        return normalize_and_split("".join(sample)) == list(
            chain(*map(normalize_and_split, sample))
        )


def _pretokenize(texts: pa.Array, separators: str) -> tuple[pa.Array, np.ndarray]:
    """Split texts before word-ending separators, returning the pieces and per-text offsets.

    Whitespace ends a word after any visible character. Punctuation does so only after an ASCII
    letter or digit, since it may form a token with a symbol or a combining mark.
    """
    text_bytes = RaggedArray.from_arrow(texts)
    data = text_bytes.values
    is_visible = classify_bytes(data) >= STOP
    preceding_indices = np.flatnonzero(_character_mask(data[1:], separators))
    follows_alphanumeric = _character_mask(
        data[preceding_indices], string.ascii_letters + string.digits
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[preceding_indices + 1] = np.where(
        is_visible[preceding_indices + 1],
        follows_alphanumeric,
        is_visible[preceding_indices],
    )
    is_boundary[text_bytes.offsets] = True
    split_offsets = np.flatnonzero(is_boundary)
    return RaggedArray(data, split_offsets).to_arrow(
        pa.string()
    ), split_offsets.searchsorted(text_bytes.offsets)


def _character_mask(data: np.ndarray, characters: str) -> np.ndarray:
    lookup_table = np.zeros(256, bool)
    lookup_table[list(characters.encode("ascii"))] = True
    return lookup_table[data]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the length of the common prefix of two arrays."""
    length = min(len(a), len(b))
    return int(np.append(a[:length] != b[:length], True).argmax())
